-- Case feed counts as 64-bit integers with the number of bad columns per row.
SELECT source_file, line_no, batch_id,
       CASE WHEN regexp_full_match(replace(regexp_replace(population, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(population, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END AS population,
       CASE WHEN regexp_full_match(replace(regexp_replace(total_cases, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(total_cases, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END AS total_cases,
       CASE WHEN regexp_full_match(replace(regexp_replace(new_cases, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(new_cases, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END AS new_cases,
       CASE WHEN regexp_full_match(replace(regexp_replace(total_deaths, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(total_deaths, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END AS total_deaths,
       CASE WHEN regexp_full_match(replace(regexp_replace(new_deaths, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(new_deaths, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END AS new_deaths,
       CAST(CAST(COALESCE(population IS NOT NULL AND replace(regexp_replace(population, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', '') <> '' AND (CASE WHEN regexp_full_match(replace(regexp_replace(population, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(population, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NULL, FALSE) AS INTEGER) + CAST(COALESCE(total_cases IS NOT NULL AND replace(regexp_replace(total_cases, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', '') <> '' AND (CASE WHEN regexp_full_match(replace(regexp_replace(total_cases, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(total_cases, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NULL, FALSE) AS INTEGER) + CAST(COALESCE(new_cases IS NOT NULL AND replace(regexp_replace(new_cases, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', '') <> '' AND (CASE WHEN regexp_full_match(replace(regexp_replace(new_cases, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(new_cases, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NULL, FALSE) AS INTEGER) + CAST(COALESCE(total_deaths IS NOT NULL AND replace(regexp_replace(total_deaths, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', '') <> '' AND (CASE WHEN regexp_full_match(replace(regexp_replace(total_deaths, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(total_deaths, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NULL, FALSE) AS INTEGER) + CAST(COALESCE(new_deaths IS NOT NULL AND replace(regexp_replace(new_deaths, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', '') <> '' AND (CASE WHEN regexp_full_match(replace(regexp_replace(new_deaths, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(new_deaths, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NULL, FALSE) AS INTEGER) AS INTEGER) AS bad_columns
FROM case_feed

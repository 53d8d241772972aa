-- Per delivered case batch: rows read, rejected and kept in silver.
WITH a AS (
  SELECT upper(regexp_replace(alias, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS k, MIN(location) AS alias_location, MAX(NULLIF(regexp_replace(iso_code, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '')) AS alias_iso
  FROM location_aliases
  GROUP BY 1
), flagged AS (
  SELECT f.source_file, f.line_no, f.batch_id, f.location AS raw_location, f.date AS raw_date,
         CASE WHEN a.k IS NOT NULL THEN a.alias_location ELSE regexp_replace(f.location, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') END AS location,
         COALESCE(a.alias_iso, NULLIF(regexp_replace(f.iso_code, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '')) AS iso_code,
         NULLIF(regexp_replace(f.continent, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS continent,
         CASE WHEN regexp_full_match(regexp_replace(f.date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(f.date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(regexp_replace(f.date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(regexp_replace(f.date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '%m/%d/%Y') AS DATE)
            WHEN regexp_full_match(regexp_replace(f.date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(regexp_replace(f.date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '%Y/%m/%d') AS DATE) END AS report_date,
         CASE WHEN regexp_full_match(replace(regexp_replace(f.population, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(f.population, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END AS population,
         CASE WHEN regexp_full_match(replace(regexp_replace(f.total_cases, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(f.total_cases, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END AS total_cases,
         CASE WHEN regexp_full_match(replace(regexp_replace(f.new_cases, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(f.new_cases, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END AS new_cases,
         CASE WHEN regexp_full_match(replace(regexp_replace(f.total_deaths, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(f.total_deaths, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END AS total_deaths,
         CASE WHEN regexp_full_match(replace(regexp_replace(f.new_deaths, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(f.new_deaths, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END AS new_deaths,
         CASE WHEN NULLIF(regexp_replace(f.location, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') IS NULL THEN 'bad_location'
            WHEN (CASE WHEN regexp_full_match(regexp_replace(f.date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(f.date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(regexp_replace(f.date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(regexp_replace(f.date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '%m/%d/%Y') AS DATE)
            WHEN regexp_full_match(regexp_replace(f.date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(regexp_replace(f.date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '%Y/%m/%d') AS DATE) END) IS NULL THEN 'bad_date'
            WHEN COALESCE(f.population IS NOT NULL AND replace(regexp_replace(f.population, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', '') <> '' AND (CASE WHEN regexp_full_match(replace(regexp_replace(f.population, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(f.population, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NULL, FALSE) OR COALESCE(f.total_cases IS NOT NULL AND replace(regexp_replace(f.total_cases, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', '') <> '' AND (CASE WHEN regexp_full_match(replace(regexp_replace(f.total_cases, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(f.total_cases, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NULL, FALSE) OR COALESCE(f.new_cases IS NOT NULL AND replace(regexp_replace(f.new_cases, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', '') <> '' AND (CASE WHEN regexp_full_match(replace(regexp_replace(f.new_cases, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(f.new_cases, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NULL, FALSE) OR COALESCE(f.total_deaths IS NOT NULL AND replace(regexp_replace(f.total_deaths, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', '') <> '' AND (CASE WHEN regexp_full_match(replace(regexp_replace(f.total_deaths, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(f.total_deaths, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NULL, FALSE) OR COALESCE(f.new_deaths IS NOT NULL AND replace(regexp_replace(f.new_deaths, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', '') <> '' AND (CASE WHEN regexp_full_match(replace(regexp_replace(f.new_deaths, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(f.new_deaths, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NULL, FALSE) THEN 'bad_number' END AS reason
  FROM case_feed f LEFT JOIN a ON upper(regexp_replace(f.location, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) = a.k
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (
           PARTITION BY location, report_date
           ORDER BY batch_id DESC, line_no DESC, iso_code DESC NULLS LAST, continent DESC NULLS LAST,
                    population DESC NULLS LAST, total_cases DESC NULLS LAST, new_cases DESC NULLS LAST,
                    total_deaths DESC NULLS LAST, new_deaths DESC NULLS LAST) AS rn
  FROM flagged
  WHERE reason IS NULL
), kept AS (
  SELECT batch_id, COUNT(*) AS rows_kept FROM ranked WHERE rn = 1 GROUP BY batch_id
), batches AS (
  SELECT batch_id, MAX(source_file) AS source_file, COUNT(*) AS rows_in,
         COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected
  FROM flagged
  GROUP BY batch_id
)
SELECT b.batch_id, b.source_file, b.rows_in, b.rows_rejected, COALESCE(k.rows_kept, 0) AS rows_kept,
       CASE WHEN b.rows_rejected = 0 THEN 'ok' ELSE 'partial' END AS status
FROM batches b LEFT JOIN kept k ON b.batch_id = k.batch_id

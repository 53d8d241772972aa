-- Silver vaccination table: newest accepted delivery per (location, date).
WITH a AS (
  SELECT upper(regexp_replace(alias, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS k, MIN(location) AS alias_location, MAX(NULLIF(regexp_replace(iso_code, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '')) AS alias_iso
  FROM location_aliases
  GROUP BY 1
), flagged AS (
  SELECT f.source_file, f.line_no, f.batch_id, f.location AS raw_location, f.date AS raw_date,
         CASE WHEN a.k IS NOT NULL THEN a.alias_location ELSE regexp_replace(f.location, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') END AS location,
         COALESCE(a.alias_iso, NULLIF(regexp_replace(f.iso_code, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '')) AS iso_code,
         CASE WHEN regexp_full_match(regexp_replace(f.date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(f.date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(regexp_replace(f.date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(regexp_replace(f.date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '%m/%d/%Y') AS DATE)
            WHEN regexp_full_match(regexp_replace(f.date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(regexp_replace(f.date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '%Y/%m/%d') AS DATE) END AS report_date,
         CASE WHEN regexp_full_match(replace(regexp_replace(f.total_vaccinations, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(f.total_vaccinations, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END AS total_vaccinations,
         CASE WHEN regexp_full_match(replace(regexp_replace(f.people_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(f.people_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END AS people_vaccinated,
         CASE WHEN regexp_full_match(replace(regexp_replace(f.people_fully_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(f.people_fully_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END AS people_fully_vaccinated,
         CASE WHEN regexp_full_match(replace(regexp_replace(f.new_vaccinations, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(f.new_vaccinations, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END AS new_vaccinations,
         CASE WHEN regexp_full_match(regexp_replace(f.people_vaccinated_per_hundred, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(f.people_vaccinated_per_hundred, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS people_vaccinated_per_hundred,
         CASE WHEN NULLIF(regexp_replace(f.location, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') IS NULL THEN 'bad_location'
            WHEN (CASE WHEN regexp_full_match(regexp_replace(f.date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(f.date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(regexp_replace(f.date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(regexp_replace(f.date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '%m/%d/%Y') AS DATE)
            WHEN regexp_full_match(regexp_replace(f.date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(regexp_replace(f.date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '%Y/%m/%d') AS DATE) END) IS NULL THEN 'bad_date'
            WHEN COALESCE(f.total_vaccinations IS NOT NULL AND replace(regexp_replace(f.total_vaccinations, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', '') <> '' AND (CASE WHEN regexp_full_match(replace(regexp_replace(f.total_vaccinations, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(f.total_vaccinations, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NULL, FALSE) OR COALESCE(f.people_vaccinated IS NOT NULL AND replace(regexp_replace(f.people_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', '') <> '' AND (CASE WHEN regexp_full_match(replace(regexp_replace(f.people_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(f.people_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NULL, FALSE) OR COALESCE(f.people_fully_vaccinated IS NOT NULL AND replace(regexp_replace(f.people_fully_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', '') <> '' AND (CASE WHEN regexp_full_match(replace(regexp_replace(f.people_fully_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(f.people_fully_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NULL, FALSE) OR COALESCE(f.new_vaccinations IS NOT NULL AND replace(regexp_replace(f.new_vaccinations, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', '') <> '' AND (CASE WHEN regexp_full_match(replace(regexp_replace(f.new_vaccinations, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(f.new_vaccinations, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END) IS NULL, FALSE) OR COALESCE(f.people_vaccinated_per_hundred IS NOT NULL AND regexp_replace(f.people_vaccinated_per_hundred, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') <> '' AND (CASE WHEN regexp_full_match(regexp_replace(f.people_vaccinated_per_hundred, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(f.people_vaccinated_per_hundred, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END) IS NULL, FALSE) THEN 'bad_number' END AS reason
  FROM vaccination_feed f LEFT JOIN a ON upper(regexp_replace(f.location, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) = a.k
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (
           PARTITION BY location, report_date
           ORDER BY batch_id DESC, line_no DESC, iso_code DESC NULLS LAST,
                    total_vaccinations DESC NULLS LAST, people_vaccinated DESC NULLS LAST,
                    people_fully_vaccinated DESC NULLS LAST, new_vaccinations DESC NULLS LAST,
                    people_vaccinated_per_hundred DESC NULLS LAST) AS rn
  FROM flagged
  WHERE reason IS NULL
)
SELECT location, iso_code, report_date AS date, total_vaccinations, people_vaccinated, people_fully_vaccinated,
       new_vaccinations, people_vaccinated_per_hundred, batch_id
FROM ranked
WHERE rn = 1

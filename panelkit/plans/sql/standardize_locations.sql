-- Case feed rows with canonical location and code, cleaned continent and a match flag.
WITH a AS (
  SELECT upper(regexp_replace(alias, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS k, MIN(location) AS alias_location, MAX(NULLIF(regexp_replace(iso_code, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '')) AS alias_iso
  FROM location_aliases
  GROUP BY 1
)
SELECT f.source_file, f.line_no, f.batch_id, f.location AS raw_location,
       CASE WHEN a.k IS NOT NULL THEN a.alias_location ELSE regexp_replace(f.location, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') END AS location,
       COALESCE(a.alias_iso, NULLIF(regexp_replace(f.iso_code, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '')) AS iso_code,
       NULLIF(regexp_replace(f.continent, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS continent,
       a.k IS NOT NULL AS matched
FROM case_feed f LEFT JOIN a ON upper(regexp_replace(f.location, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) = a.k

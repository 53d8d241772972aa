-- Case feed rows per source and delivery delay in days.
SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS source,
       CAST(CAST(arrived_at AS DATE) - report_date AS INTEGER) AS lag_days,
       COUNT(*) AS rows
FROM (SELECT source_file, arrived_at, CASE WHEN regexp_full_match(regexp_replace(date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(regexp_replace(date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(regexp_replace(date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '%m/%d/%Y') AS DATE)
            WHEN regexp_full_match(regexp_replace(date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(regexp_replace(date, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '%Y/%m/%d') AS DATE) END AS report_date FROM case_feed) p
WHERE report_date IS NOT NULL
GROUP BY 1, 2

-- Trailing 7-row mean cases and deaths and coverage for every country day.
WITH v AS (
  SELECT location, date, MAX(CASE WHEN regexp_full_match(replace(regexp_replace(people_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(people_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END) AS pv, MAX(CASE WHEN regexp_full_match(replace(regexp_replace(people_fully_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(people_fully_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END) AS pfv
  FROM vaccination_panel
  GROUP BY location, date
)
SELECT d.location, d.date,
       CAST(sign(SUM(d.new_cases) OVER w) * sign(COUNT(d.new_cases) OVER w) * ((200 * abs(CAST(SUM(d.new_cases) OVER w AS HUGEINT)) + abs(COUNT(d.new_cases) OVER w)) // (2 * abs(NULLIF(COUNT(d.new_cases) OVER w, 0)))) AS DOUBLE) / 100 AS avg7_cases,
       CAST(sign(SUM(d.new_deaths) OVER w) * sign(COUNT(d.new_deaths) OVER w) * ((200 * abs(CAST(SUM(d.new_deaths) OVER w AS HUGEINT)) + abs(COUNT(d.new_deaths) OVER w)) // (2 * abs(NULLIF(COUNT(d.new_deaths) OVER w, 0)))) AS DOUBLE) / 100 AS avg7_deaths,
       CAST(sign(v.pv) * sign(d.population) * ((20000 * abs(CAST(v.pv AS HUGEINT)) + abs(d.population)) // (2 * abs(NULLIF(d.population, 0)))) AS DOUBLE) / 100 AS pct_one_dose,
       CAST(sign(v.pfv) * sign(d.population) * ((20000 * abs(CAST(v.pfv AS HUGEINT)) + abs(d.population)) // (2 * abs(NULLIF(d.population, 0)))) AS DOUBLE) / 100 AS pct_full
FROM death_panel d LEFT JOIN v ON d.location = v.location AND d.date = v.date
WHERE d.continent IS NOT NULL
WINDOW w AS (PARTITION BY d.location ORDER BY d.date, d.new_cases NULLS FIRST, d.new_deaths NULLS FIRST, d.population NULLS FIRST, d.total_cases NULLS FIRST, d.total_deaths NULLS FIRST, d.iso_code NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)

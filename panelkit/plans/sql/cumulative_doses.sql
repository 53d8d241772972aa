-- Running doses of Canada over its joined case and vaccination rows.
WITH v AS (
  SELECT location, date,
         CASE WHEN regexp_full_match(replace(regexp_replace(new_vaccinations, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(new_vaccinations, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END AS nv,
         CASE WHEN regexp_full_match(replace(regexp_replace(people_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(people_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END AS pv,
         CASE WHEN regexp_full_match(replace(regexp_replace(people_fully_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(people_fully_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END AS pfv
  FROM vaccination_panel
), j AS (
  SELECT d.continent, d.location, d.date, d.population, d.new_cases, d.new_deaths, v.nv, v.pv, v.pfv
  FROM death_panel d JOIN v ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL AND d.location = 'Canada'
), m AS (
  SELECT *,
         CAST(SUM(nv) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS rolling_doses,
         CAST(SUM(new_deaths) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS rolling_deaths,
         CAST(SUM(new_cases) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS rolling_cases
  FROM j
)
SELECT continent, location, date AS record_date, population, nv AS new_vaccinations, rolling_doses AS rolling_ppl_vac
FROM m
ORDER BY record_date

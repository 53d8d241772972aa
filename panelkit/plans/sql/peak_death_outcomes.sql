-- Each G7 country's deadliest joined day and the shares on that day.
WITH v AS (
  SELECT location, date,
         CASE WHEN regexp_full_match(replace(regexp_replace(new_vaccinations, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(new_vaccinations, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END AS nv,
         CASE WHEN regexp_full_match(replace(regexp_replace(people_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(people_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END AS pv,
         CASE WHEN regexp_full_match(replace(regexp_replace(people_fully_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(people_fully_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END AS pfv
  FROM vaccination_panel
), j AS (
  SELECT d.continent, d.location, d.date, d.population, d.new_cases, d.new_deaths, v.nv, v.pv, v.pfv
  FROM death_panel d JOIN v ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL AND d.location IN ('Canada', 'United States', 'United Kingdom', 'France', 'Germany', 'Italy', 'Japan')
), m AS (
  SELECT *,
         CAST(SUM(nv) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS rolling_doses,
         CAST(SUM(new_deaths) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS rolling_deaths,
         CAST(SUM(new_cases) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS rolling_cases
  FROM j
)
SELECT location AS country, date AS peak_death_date, new_deaths AS peak_death_count,
       CAST(sign(pv) * sign(population) * ((20000 * abs(CAST(pv AS HUGEINT)) + abs(population)) // (2 * abs(NULLIF(population, 0)))) AS DOUBLE) / 100 AS pct_at_least_one_dose,
       CAST(sign(pfv) * sign(population) * ((20000 * abs(CAST(pfv AS HUGEINT)) + abs(population)) // (2 * abs(NULLIF(population, 0)))) AS DOUBLE) / 100 AS pct_fully_vaccinated,
       CAST(sign(rolling_deaths) * sign(population) * ((20000 * abs(CAST(rolling_deaths AS HUGEINT)) + abs(population)) // (2 * abs(NULLIF(population, 0)))) AS DOUBLE) / 100 AS pct_died_to_date,
       CAST(sign(rolling_cases) * sign(population) * ((20000 * abs(CAST(rolling_cases AS HUGEINT)) + abs(population)) // (2 * abs(NULLIF(population, 0)))) AS DOUBLE) / 100 AS pct_cases_to_date,
       CAST(sign(rolling_deaths) * sign(rolling_cases) * ((20000 * abs(CAST(rolling_deaths AS HUGEINT)) + abs(rolling_cases)) // (2 * abs(NULLIF(rolling_cases, 0)))) AS DOUBLE) / 100 AS case_fatality_ratio_pct
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY location
                               ORDER BY new_deaths DESC NULLS LAST, date, population DESC NULLS LAST,
                                        new_cases DESC NULLS LAST, pv DESC NULLS LAST, pfv DESC NULLS LAST) AS rn
  FROM m
) p
WHERE rn = 1
ORDER BY country

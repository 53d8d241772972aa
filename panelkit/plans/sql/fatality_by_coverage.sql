-- Deaths per case of each continent's countries, by the share vaccinated at the time.
WITH published AS (
  SELECT location, date, MAX(people_vaccinated_per_hundred) AS coverage
  FROM vaccination_panel
  WHERE people_vaccinated_per_hundred IS NOT NULL AND NOT isnan(people_vaccinated_per_hundred)
  GROUP BY location, date
), days AS (
  SELECT d.continent, d.new_cases, d.new_deaths,
         CASE WHEN p.coverage >= 75 THEN 75 WHEN p.coverage >= 50 THEN 50
              WHEN p.coverage >= 25 THEN 25 WHEN p.coverage >= 0 THEN 0 END AS coverage_from
  FROM death_panel d ASOF LEFT JOIN published p ON d.location = p.location AND d.date >= p.date
  WHERE d.continent IS NOT NULL
), sums AS (
  SELECT continent, coverage_from, COUNT(*) AS country_days,
         CAST(SUM(new_cases) AS BIGINT) AS cases, CAST(SUM(new_deaths) AS BIGINT) AS deaths
  FROM days
  GROUP BY continent, coverage_from
)
SELECT *, CAST(sign(deaths) * sign(cases) * ((20000 * abs(CAST(deaths AS HUGEINT)) + abs(cases)) // (2 * abs(NULLIF(cases, 0)))) AS DOUBLE) / 100 AS death_pct
FROM sums

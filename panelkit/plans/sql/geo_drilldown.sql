-- Cases, deaths and rates per 100,000 by country, continent and world, whole table.
WITH c AS (
  SELECT continent, location, MAX(iso_code) AS iso_code, MAX(population) AS population,
         CAST(SUM(new_cases) AS BIGINT) AS cases, CAST(SUM(new_deaths) AS BIGINT) AS deaths
  FROM death_panel
  WHERE continent IS NOT NULL
  GROUP BY continent, location
), r AS (
  SELECT 'country' AS level, continent, location, iso_code, population, cases, deaths FROM c
  UNION ALL
  SELECT 'continent', continent, NULL, NULL, CAST(SUM(population) AS BIGINT), CAST(SUM(cases) AS BIGINT),
         CAST(SUM(deaths) AS BIGINT)
  FROM c GROUP BY continent
  UNION ALL
  SELECT 'world', NULL, NULL, NULL, CAST(SUM(population) AS BIGINT), CAST(SUM(cases) AS BIGINT),
         CAST(SUM(deaths) AS BIGINT)
  FROM c
)
SELECT level, continent, location, iso_code, population, cases, deaths,
       CAST(sign(cases) * sign(population) * ((20000000 * abs(CAST(cases AS HUGEINT)) + abs(population)) // (2 * abs(NULLIF(population, 0)))) AS DOUBLE) / 100 AS cases_per_100k,
       CAST(sign(deaths) * sign(population) * ((20000000 * abs(CAST(deaths AS HUGEINT)) + abs(population)) // (2 * abs(NULLIF(population, 0)))) AS DOUBLE) / 100 AS deaths_per_100k
FROM r

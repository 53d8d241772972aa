-- People vaccinated in each continent and the world by day, each country's last value counting.
WITH countries AS (
  SELECT location, MAX(continent) AS continent, MAX(population) AS population
  FROM death_panel WHERE continent IS NOT NULL GROUP BY location HAVING MAX(population) <> 0
), members AS (
  SELECT * FROM countries UNION ALL SELECT location, NULL, population FROM countries
), v AS (
  SELECT location, date,
         MAX(CASE WHEN regexp_full_match(replace(regexp_replace(people_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(people_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END) AS one,
         MAX(CASE WHEN regexp_full_match(replace(regexp_replace(people_fully_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(replace(regexp_replace(people_fully_vaccinated, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ',', ''), '^(-?[0-9]+)', 1) AS BIGINT) END) AS full_
  FROM vaccination_panel GROUP BY location, date
), days AS (
  SELECT DISTINCT continent, date FROM members JOIN v USING (location)
), sums AS (
  SELECT d.continent, d.date, CAST(SUM(one.one) AS BIGINT) AS people_vaccinated,
         CAST(SUM(two.full_) AS BIGINT) AS people_fully_vaccinated, CAST(SUM(d.population) AS BIGINT) AS population
  FROM (SELECT days.*, m.location, m.population FROM days JOIN members m ON m.continent IS NOT DISTINCT FROM days.continent) d
  ASOF LEFT JOIN (SELECT * FROM v WHERE one IS NOT NULL) one ON one.location = d.location AND d.date >= one.date
  ASOF LEFT JOIN (SELECT * FROM v WHERE full_ IS NOT NULL) two ON two.location = d.location AND d.date >= two.date
  GROUP BY d.continent, d.date
)
SELECT *, CAST(sign(people_vaccinated) * sign(population) * ((20000 * abs(CAST(people_vaccinated AS HUGEINT)) + abs(population)) // (2 * abs(NULLIF(population, 0)))) AS DOUBLE) / 100 AS pct_one_dose,
       CAST(sign(people_fully_vaccinated) * sign(population) * ((20000 * abs(CAST(people_fully_vaccinated AS HUGEINT)) + abs(population)) // (2 * abs(NULLIF(population, 0)))) AS DOUBLE) / 100 AS pct_full
FROM sums

-- Published totals of the world and the continents beside the sum of their countries, each country's last total counting.
WITH members AS (
  SELECT DISTINCT continent AS area, location FROM death_panel WHERE continent IS NOT NULL
  UNION SELECT 'World', location FROM death_panel WHERE continent IS NOT NULL
), totals AS (
  SELECT m.area, m.location, d.date, MAX(d.total_cases) AS cases, MAX(d.total_deaths) AS deaths
  FROM members m JOIN death_panel d ON d.location = m.location AND d.continent IS NOT NULL AND m.area IN (d.continent, 'World')
  GROUP BY m.area, m.location, d.date
), published AS (
  SELECT location AS area, date, MAX(total_cases) AS published_cases, MAX(total_deaths) AS published_deaths
  FROM death_panel
  WHERE continent IS NULL AND (location = 'World' OR location IN (SELECT continent FROM death_panel WHERE continent IS NOT NULL))
  GROUP BY location, date
), sums AS (
  SELECT p.area, p.date, CAST(SUM(c.cases) AS BIGINT) AS member_cases, CAST(SUM(d.deaths) AS BIGINT) AS member_deaths
  FROM (SELECT p.area, p.date, m.location FROM published p JOIN members m USING (area)) p
  ASOF LEFT JOIN (SELECT * FROM totals WHERE cases IS NOT NULL) c ON c.area = p.area AND c.location = p.location AND p.date >= c.date
  ASOF LEFT JOIN (SELECT * FROM totals WHERE deaths IS NOT NULL) d ON d.area = p.area AND d.location = p.location AND p.date >= d.date
  GROUP BY p.area, p.date
)
SELECT area, date, published_cases, member_cases, published_cases - member_cases AS cases_gap,
       published_deaths, member_deaths, published_deaths - member_deaths AS deaths_gap
FROM published LEFT JOIN sums USING (area, date)

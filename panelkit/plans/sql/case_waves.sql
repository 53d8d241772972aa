-- Every country's waves of infection: runs of days whose week had 70 cases or more in 100,000 people.
WITH days AS (
  SELECT location, date, MAX(new_cases) AS cases, MAX(new_deaths) AS deaths
  FROM death_panel WHERE continent IS NOT NULL GROUP BY location, date
), people AS (
  SELECT location, MAX(population) AS population FROM death_panel WHERE continent IS NOT NULL GROUP BY location
), high AS (
  SELECT d.location, d.date, SUM(w.cases) AS week
  FROM days d JOIN people p USING (location) JOIN days w ON w.location = d.location AND w.date BETWEEN d.date - 6 AND d.date
  WHERE p.population <> 0
  GROUP BY d.location, d.date, p.population
  HAVING SUM(w.cases) * 100000 >= 70 * CAST(p.population AS HUGEINT)
), starts AS (
  SELECT *, CASE WHEN date - LAG(date) OVER (PARTITION BY location ORDER BY date) <= 14 THEN 0 ELSE 1 END AS first FROM high
), numbered AS (
  SELECT *, CAST(SUM(first) OVER (PARTITION BY location ORDER BY date) AS INTEGER) AS wave FROM starts
), spans AS (
  SELECT location, wave, MIN(date) AS first_day, MAX(date) AS last_day, FIRST(date ORDER BY week DESC, date) AS peak_day
  FROM numbered GROUP BY location, wave
), sums AS (
  SELECT s.location, s.wave, s.first_day, s.last_day, s.peak_day, CAST(SUM(d.cases) AS BIGINT) AS cases, CAST(SUM(d.deaths) AS BIGINT) AS deaths
  FROM spans s JOIN days d ON d.location = s.location AND d.date BETWEEN s.first_day AND s.last_day
  GROUP BY ALL
), published AS (
  SELECT location, date, MAX(people_vaccinated_per_hundred) AS coverage
  FROM vaccination_panel
  WHERE people_vaccinated_per_hundred IS NOT NULL AND NOT isnan(people_vaccinated_per_hundred)
  GROUP BY location, date
)
SELECT s.*, CAST(sign(deaths) * sign(cases) * ((20000 * abs(CAST(deaths AS HUGEINT)) + abs(cases)) // (2 * abs(NULLIF(cases, 0)))) AS DOUBLE) / 100 AS death_pct,
       p.coverage AS pct_vaccinated
FROM sums s ASOF LEFT JOIN published p ON p.location = s.location AND s.peak_day >= p.date

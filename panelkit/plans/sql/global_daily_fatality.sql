-- Country cases and deaths per day and deaths as a share of cases.
SELECT date AS record_date, daily_cases, daily_deaths,
       CAST(sign(daily_deaths) * sign(daily_cases) * ((20000 * abs(CAST(daily_deaths AS HUGEINT)) + abs(daily_cases)) // (2 * abs(NULLIF(daily_cases, 0)))) AS DOUBLE) / 100 AS death_pct
FROM (
  SELECT date, CAST(SUM(new_cases) AS BIGINT) AS daily_cases, CAST(SUM(new_deaths) AS BIGINT) AS daily_deaths
  FROM death_panel
  WHERE continent IS NOT NULL
  GROUP BY date
) g
ORDER BY record_date

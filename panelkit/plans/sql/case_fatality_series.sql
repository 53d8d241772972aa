-- Cumulative deaths as a share of cumulative cases, for Canada.
SELECT location, date AS record_date, total_cases, total_deaths,
       CAST(sign(total_deaths) * sign(total_cases) * ((20000 * abs(CAST(total_deaths AS HUGEINT)) + abs(total_cases)) // (2 * abs(NULLIF(total_cases, 0)))) AS DOUBLE) / 100 AS death_pct
FROM death_panel
WHERE location = 'Canada'
ORDER BY record_date

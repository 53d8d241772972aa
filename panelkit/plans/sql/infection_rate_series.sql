-- Cumulative cases as a share of population, for Canada.
SELECT location, date AS record_date, total_cases, population,
       CAST(sign(total_cases) * sign(population) * ((20000 * abs(CAST(total_cases AS HUGEINT)) + abs(population)) // (2 * abs(NULLIF(population, 0)))) AS DOUBLE) / 100 AS infected_pct
FROM death_panel
WHERE location = 'Canada'
ORDER BY record_date

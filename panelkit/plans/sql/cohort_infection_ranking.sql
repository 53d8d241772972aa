-- The peak infection ranking of the G7 cohort.
SELECT location, population, max_infection_cnt,
       CAST(sign(max_infection_cnt) * sign(population) * ((20000 * abs(CAST(max_infection_cnt AS HUGEINT)) + abs(population)) // (2 * abs(NULLIF(population, 0)))) AS DOUBLE) / 100 AS infected_pct
FROM (
  SELECT location, population, MAX(total_cases) AS max_infection_cnt
  FROM death_panel
  WHERE location IN ('Canada', 'United States', 'United Kingdom', 'France', 'Germany', 'Italy', 'Japan')
  GROUP BY location, population
) g
ORDER BY infected_pct DESC NULLS LAST, location, population NULLS FIRST

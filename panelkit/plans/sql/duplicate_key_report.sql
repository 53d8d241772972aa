-- Location-days present more than once in the case panel and whether copies differ.
SELECT location, date, CAST(SUM(n) AS BIGINT) AS copies, COUNT(*) AS distinct_versions, COUNT(*) > 1 AS conflicting
FROM (
  SELECT iso_code, continent, location, date, population, total_cases, new_cases, total_deaths, new_deaths,
         COUNT(*) AS n
  FROM death_panel
  GROUP BY ALL
) v
GROUP BY location, date
HAVING SUM(n) > 1

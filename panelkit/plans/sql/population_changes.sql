-- Locations with more than one reported population, each value's date span.
WITH s AS (
  SELECT location, population, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS rows
  FROM death_panel
  WHERE population IS NOT NULL
  GROUP BY location, population
)
SELECT * FROM s
WHERE location IN (SELECT location FROM s GROUP BY location HAVING COUNT(*) > 1)

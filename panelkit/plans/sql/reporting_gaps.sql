-- Consecutive distinct report dates of a location more than one day apart.
SELECT location, date AS gap_start, next_date AS gap_end, CAST(next_date - date - 1 AS INTEGER) AS missing_days
FROM (
  SELECT location, date, LEAD(date) OVER (PARTITION BY location ORDER BY date) AS next_date
  FROM (SELECT DISTINCT location, date FROM death_panel WHERE date IS NOT NULL) d
) g
WHERE next_date - date > 1

-- Core measures of every case-panel row, areas included.
SELECT location, date AS record_date, total_cases, new_cases, total_deaths, population
FROM death_panel
ORDER BY location, record_date

-- Case panel rows with negative daily cases or deaths.
SELECT location, date, new_cases, new_deaths, total_cases
FROM death_panel
WHERE new_cases < 0 OR new_deaths < 0

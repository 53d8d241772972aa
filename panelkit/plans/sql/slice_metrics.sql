-- Long table of the four case metrics for every country row, whole table, all continents.
SELECT continent, location, date, 'new_cases' AS metric, new_cases AS value FROM death_panel WHERE continent IS NOT NULL
UNION ALL
SELECT continent, location, date, 'new_deaths' AS metric, new_deaths AS value FROM death_panel WHERE continent IS NOT NULL
UNION ALL
SELECT continent, location, date, 'total_cases' AS metric, total_cases AS value FROM death_panel WHERE continent IS NOT NULL
UNION ALL
SELECT continent, location, date, 'total_deaths' AS metric, total_deaths AS value FROM death_panel WHERE continent IS NOT NULL

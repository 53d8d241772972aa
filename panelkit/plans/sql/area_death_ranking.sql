-- Highest cumulative deaths of each aggregate area.
SELECT location, MAX(total_deaths) AS max_deaths
FROM death_panel
WHERE continent IS NULL
GROUP BY location
ORDER BY max_deaths DESC NULLS LAST, location

-- Country rows of the case panel, every column.
SELECT * FROM death_panel
WHERE continent IS NOT NULL
ORDER BY continent, location, date

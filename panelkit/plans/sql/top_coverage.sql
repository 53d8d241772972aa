-- The ten locations with the highest peak first-dose coverage.
SELECT location AS country, MAX(people_vaccinated_per_hundred) AS pct_vaccinated
FROM vaccination_panel
WHERE people_vaccinated_per_hundred IS NOT NULL
GROUP BY location
ORDER BY pct_vaccinated DESC, country
LIMIT 10

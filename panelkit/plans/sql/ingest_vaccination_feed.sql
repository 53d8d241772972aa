-- Bronze vaccination table: every delivered row exactly as delivered.
SELECT source_file, line_no, batch_id, arrived_at, location, iso_code, date, total_vaccinations,
       people_vaccinated, people_fully_vaccinated, new_vaccinations, people_vaccinated_per_hundred
FROM vaccination_feed

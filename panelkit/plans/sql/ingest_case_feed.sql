-- Bronze case table: every delivered row exactly as delivered.
SELECT source_file, line_no, batch_id, arrived_at, iso_code, continent, location, date, population,
       total_cases, new_cases, total_deaths, new_deaths
FROM case_feed

SELECT year(registered_on)::INTEGER AS registration_year, count(*) AS entities
FROM stored_entities
WHERE registration_year >= 1996
GROUP BY ALL

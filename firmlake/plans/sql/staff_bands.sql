-- Each company with its band of staff size.
SELECT *,
    len([bound FOR bound IN [1, 10, 50, 250] IF employees >= bound])::INTEGER AS sort_key,
    ['0', '1-9', '10-49', '50-249', '250+'][sort_key + 1] AS band
FROM stored_entities

WITH bands (band, sort_key, youngest, oldest) AS (VALUES
    ('0-1', 0, -9999, 1), ('2-4', 1, 2, 4), ('5-9', 2, 5, 9),
    ('10-19', 3, 10, 19), ('20-49', 4, 20, 49), ('50+', 5, 50, 9999)
)
SELECT coalesce(band, 'unknown') AS band, coalesce(sort_key, 99) AS sort_key, count(*) AS entities
FROM stored_entities
LEFT JOIN bands ON 2026 - year(founded_on) BETWEEN youngest AND oldest
GROUP BY ALL

-- Builds on: counties
SELECT org_id, name, municipality_code, municipality, coalesce(county, 'Unknown') AS county
FROM stored_entities
LEFT JOIN counties ON code = municipality_code[:2]

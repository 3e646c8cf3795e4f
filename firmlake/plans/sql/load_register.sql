-- Builds on: flatten_entities, dump_violations
SELECT * EXCLUDE (doc_no, dump_date), dump_date
FROM flatten_entities
WHERE dump_date = (SELECT max(dump_date) FROM dump_violations WHERE sound)
UNION ALL BY NAME
SELECT * EXCLUDE (fetched_at)
FROM stored_entities
WHERE NOT EXISTS (SELECT 1 FROM dump_violations WHERE sound)

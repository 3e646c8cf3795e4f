-- Builds on: entity_documents
SELECT doc_no, dump_date, e.* EXCLUDE (origin, origin_id, hit_no)
FROM entity_dump
JOIN entity_documents e ON origin = 'dump' AND origin_id = doc_no

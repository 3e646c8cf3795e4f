-- Builds on: landed_statements
-- Every readable register document and statement.
SELECT 'entities' AS kind, doc_no, 0 AS item_no, doc::JSON AS doc
FROM entity_dump
WHERE json_valid(doc)
UNION ALL
SELECT 'accounts', response_id, item_no, s FROM landed_statements

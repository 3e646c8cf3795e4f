-- Builds on: raw_documents
-- The leaf paths of each document. A node's owner is the key that it, or its array, stands under.
WITH nodes AS (
    SELECT kind, doc_no, item_no, fullkey, type, value::VARCHAR AS text,
        regexp_replace(fullkey, '(\[\d+\])+$', '') AS owner
    FROM raw_documents, json_tree(doc)
), leaves AS (
    SELECT kind, doc_no, item_no, if(type = 'ARRAY', fullkey || '[]', fullkey) AS leaf
    FROM nodes
    WHERE type NOT IN ('OBJECT', 'ARRAY') OR text = '[]'
    UNION ALL
    SELECT kind, doc_no, item_no, owner
    FROM nodes
    GROUP BY ALL
    HAVING bool_and(text = '{}' OR type = 'ARRAY' AND text <> '[]')
)
SELECT DISTINCT kind, doc_no, item_no,
    regexp_replace(regexp_replace(leaf, '\[\d+\]', '[]', 'g'), '^\$\.?', '') AS path
FROM leaves
WHERE leaf <> '$'

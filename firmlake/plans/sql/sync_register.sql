-- Builds on: changes_since_cursor, entity_documents
WITH changed AS (
    SELECT * FROM changes_since_cursor
    QUALIFY row_number() OVER (PARTITION BY org_id ORDER BY update_id DESC) = 1
), refreshed AS (
    SELECT e.* EXCLUDE (origin, origin_id, hit_no)
    FROM responses r
    JOIN entity_documents e ON origin = 'lookup' AND origin_id = response_id AND e.org_id = r.org_id
    WHERE http_status = 200 AND transport_error IS NULL
        AND name IS NOT NULL AND legal_form IS NOT NULL AND r.org_id IN (SELECT org_id FROM changed)
    QUALIFY row_number() OVER (PARTITION BY r.org_id ORDER BY fetched_at DESC, response_id DESC) = 1
), register AS (
    SELECT * FROM refreshed
    UNION ALL BY NAME
    SELECT * EXCLUDE (fetched_at) FROM stored_entities ANTI JOIN refreshed USING (org_id)
)
SELECT register.*, update_id AS last_update_id,
    change_type IS NOT DISTINCT FROM 'Sletting' AS deleted,
    CASE WHEN change_type = 'Sletting' THEN timezone('UTC', changed_at)::DATE END AS deleted_on
FROM register
LEFT JOIN changed USING (org_id)

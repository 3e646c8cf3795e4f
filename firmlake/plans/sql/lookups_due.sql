-- Builds on: changes_since_cursor, entity_documents
WITH latest AS (
    SELECT org_id, update_id, changed_at, change_type FROM changes_since_cursor
    WHERE org_id IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY org_id)
), lookups AS (
    SELECT r.org_id, max(fetched_at) AS last_lookup_at
    FROM responses r
    JOIN entity_documents d ON origin = 'lookup' AND origin_id = response_id AND d.org_id = r.org_id
    WHERE source = 'entities' AND http_status = 200 AND transport_error IS NULL
        AND name IS NOT NULL AND legal_form IS NOT NULL
    GROUP BY r.org_id
)
SELECT * FROM latest LEFT JOIN lookups USING (org_id)
WHERE change_type IS DISTINCT FROM 'Sletting'
    AND (last_lookup_at IS NULL OR last_lookup_at < changed_at)

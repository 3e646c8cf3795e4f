-- Builds on: changes_since_cursor
-- Each changed company's last change, with the day on which that deleted it.
SELECT org_id, update_id, changed_at,
    CASE WHEN change_type = 'Sletting' THEN timezone('UTC', changed_at)::DATE END AS deleted_on
FROM changes_since_cursor
WHERE org_id IS NOT NULL
QUALIFY update_id = max(update_id) OVER (PARTITION BY org_id)

-- Builds on: last_role_changes, synced_snapshots
SELECT org_id, update_id, changed_at, max(fetched_at) AS last_snapshot_at
FROM last_role_changes LEFT JOIN synced_snapshots USING (org_id)
WHERE deleted_on IS NULL
GROUP BY org_id, update_id, changed_at
HAVING last_snapshot_at IS NULL OR last_snapshot_at < changed_at

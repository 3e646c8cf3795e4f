-- Builds on: last_role_changes, synced_snapshots
WITH snapshots AS (
    SELECT *, lag(held, 1, []) OVER (PARTITION BY org_id ORDER BY snapshot_date) AS before,
        deleted_on IS NULL AND changed_at > max(fetched_at) OVER (PARTITION BY org_id) AS pending
    FROM synced_snapshots LEFT JOIN last_role_changes USING (org_id)
    WHERE deleted_on IS NULL OR snapshot_date < deleted_on
), beginnings AS (
    SELECT DISTINCT org_id, snapshot_date, role, update_id, deleted_on, pending
    FROM (SELECT *, unnest(held) AS role FROM snapshots)
    WHERE NOT list_contains(before, role)
)
SELECT org_id, role.*, snapshot_date AS valid_from, coalesce((
    SELECT min(later.snapshot_date) FROM snapshots later
    WHERE later.org_id = b.org_id AND later.snapshot_date > b.snapshot_date
        AND NOT list_contains(later.held, b.role)
), deleted_on) AS valid_to, update_id AS last_update_id, coalesce(pending, false) AS pending
FROM beginnings b

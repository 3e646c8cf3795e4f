-- Builds on: winning_snapshots, flatten_roles, select_due
WITH applied AS (
    SELECT * FROM winning_snapshots
    WHERE org_id IN (SELECT org_id FROM select_due WHERE source = 'roles')
)
SELECT * FROM stored_roles ANTI JOIN applied USING (org_id, snapshot_date)
UNION ALL BY NAME
SELECT * EXCLUDE (response_id, group_no, role_no)
FROM flatten_roles SEMI JOIN applied USING (response_id)

-- Builds on: winning_snapshots, flatten_roles
WITH roles AS (
    SELECT * FROM stored_roles ANTI JOIN winning_snapshots USING (org_id, snapshot_date)
    UNION ALL BY NAME
    SELECT * FROM winning_snapshots
    LEFT JOIN flatten_roles USING (response_id, org_id, snapshot_date, fetched_at)
), snapshots AS (
    SELECT org_id, snapshot_date,
        list(DISTINCT struct_pack(
            role_group, role_type, person_name, person_born_on, holder_org_id)) AS held
    FROM roles
    GROUP BY org_id, snapshot_date
), sightings AS (
    SELECT org_id, snapshot_date, before, unnest(held) AS role
    FROM (
        SELECT *, lag(held, 1, []) OVER (PARTITION BY org_id ORDER BY snapshot_date) AS before
        FROM snapshots
    )
)
SELECT org_id, role.*, snapshot_date AS valid_from, (
    SELECT min(later.snapshot_date) FROM snapshots later
    WHERE later.org_id = s.org_id AND later.snapshot_date > s.snapshot_date
        AND NOT list_contains(later.held, s.role)
) AS valid_to
FROM sightings s
WHERE role.role_group IS NOT NULL AND NOT list_contains(before, role)

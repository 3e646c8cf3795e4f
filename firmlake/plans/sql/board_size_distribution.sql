WITH boards AS (
    SELECT snapshot_date, org_id, count(*) AS board_size
    FROM stored_roles
    WHERE role_group = 'STYR' AND role_type <> 'VARA'
    GROUP BY ALL
)
SELECT snapshot_date, board_size, count(*) AS companies FROM boards GROUP BY ALL

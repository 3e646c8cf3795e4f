SELECT snapshot_date, role_group, role_type, count(*) AS role_count FROM stored_roles GROUP BY ALL

SELECT snapshot_date, if(is_person, 'person', 'legal entity') AS holder_kind, count(*) AS role_count
FROM stored_roles
GROUP BY ALL

SELECT snapshot_date, count(*) AS role_count, count(DISTINCT org_id) AS companies,
    count(*) FILTER (is_person) AS person_roles, count(*) FILTER (NOT is_person) AS entity_roles,
    avg(is_person::INTEGER) AS person_share, avg((resigned IS TRUE)::INTEGER) AS resigned_share
FROM stored_roles
GROUP BY snapshot_date

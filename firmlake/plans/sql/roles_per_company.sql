SELECT snapshot_date, stratum, count(*) AS role_count, count(DISTINCT org_id) AS companies,
    role_count / companies AS mean_roles
FROM stored_roles
JOIN stored_sample USING (org_id)
GROUP BY snapshot_date, stratum

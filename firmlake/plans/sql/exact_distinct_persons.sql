-- The true numbers that approx_distinct_persons estimates.
SELECT year(snapshot_date) AS snapshot_year, role_group, count(*) AS role_count,
    count(DISTINCT (person_name, person_born_on)) AS persons
FROM stored_roles
WHERE is_person AND person_name IS NOT NULL AND person_born_on IS NOT NULL
GROUP BY ALL

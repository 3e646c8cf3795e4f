-- Builds on: survey_roles, birth_date_coverage
SELECT stratum, count(*) AS companies, avg(found::INTEGER) AS found_share,
    avg(role_count) AS mean_roles,
    sum(with_birth_date) / nullif(sum(person_roles), 0) AS birth_date_share,
    (SELECT c.birth_date_share FROM birth_date_coverage c) AS overall_birth_date_share
FROM survey_roles
GROUP BY stratum

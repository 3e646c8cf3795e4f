-- Builds on: survey_roles
SELECT coalesce(sum(s.person_roles), 0)::BIGINT AS person_roles,
    coalesce(sum(s.with_birth_date), 0)::BIGINT AS with_birth_date,
    sum(s.with_birth_date) / nullif(sum(s.person_roles), 0) AS birth_date_share
FROM survey_roles s

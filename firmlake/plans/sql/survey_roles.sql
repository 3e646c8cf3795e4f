-- Builds on: readable_responses
WITH answers AS (
    SELECT org_id, stratum, coalesce(json_extract(j, '$.rollegrupper[*]'), []) AS role_groups,
        coalesce(json_extract(j, '$.rollegrupper[*].roller[*]'), []) AS roles
    FROM stored_sample
    LEFT JOIN (SELECT * FROM readable_responses WHERE source = 'roles' AND is_newest) USING (org_id)
)
SELECT org_id, stratum, len(role_groups) > 0 AS found,
    len(role_groups)::INTEGER AS group_count, len(roles)::INTEGER AS role_count,
    len([r FOR r IN roles IF json_exists(r, '$.person')])::INTEGER AS person_roles,
    len([r FOR r IN roles IF json_exists(r, '$.enhet')])::INTEGER AS entity_roles,
    len([r FOR r IN roles IF (r ->> '$.person.fodselsdato') <> ''])::INTEGER AS with_birth_date,
    array_to_string(list_sort([coalesce(g ->> '$.type.kode', '?') FOR g IN role_groups]), ',')
        AS group_codes
FROM answers

-- Builds on: readable_responses
WITH role_groups AS (
    SELECT response_id, org_id, fetched_at, unnest(items) AS g,
        (generate_subscripts(items, 1) - 1)::INTEGER AS group_no
    FROM (SELECT *, json_extract(j, '$.rollegrupper[*]') AS items FROM readable_responses)
    WHERE source = 'roles'
), roles AS (
    SELECT *, unnest(items) AS r, (generate_subscripts(items, 1) - 1)::INTEGER AS role_no
    FROM (SELECT *, json_extract(g, '$.roller[*]') AS items FROM role_groups)
)
SELECT response_id, group_no, role_no, org_id, timezone('UTC', fetched_at)::DATE AS snapshot_date,
    coalesce(nullif(g ->> '$.type.kode', ''), '?') AS role_group,
    coalesce(nullif(r ->> '$.type.kode', ''), '?') AS role_type,
    TRY_CAST(regexp_extract(r ->> '$.rekkefolge', '^-?\d+$') AS INTEGER) AS position,
    json_type(r, '$.person') IS NOT DISTINCT FROM 'OBJECT' AS is_person,
    nullif(concat_ws(' ',
        nullif(r ->> '$.person.navn.fornavn', ''),
        nullif(r ->> '$.person.navn.mellomnavn', ''),
        nullif(r ->> '$.person.navn.etternavn', '')), '') AS person_name,
    TRY_CAST(regexp_extract(r ->> '$.person.fodselsdato', '^\d{4}-\d\d-\d\d$')
        AS DATE) AS person_born_on,
    TRY_CAST(regexp_extract(r ->> '$.person.erDoed', '^(true|false)$')
        AS BOOLEAN) AS person_deceased,
    r ->> '$.enhet.organisasjonsnummer' AS holder_org_id,
    list_aggregate(r ->> '$.enhet.navn[*]', 'string_agg', ' ') AS holder_name,
    TRY_CAST(regexp_extract(r ->> '$.fratraadt', '^(true|false)$') AS BOOLEAN) AS resigned,
    fetched_at
FROM roles

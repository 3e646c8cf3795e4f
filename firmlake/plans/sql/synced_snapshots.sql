-- Builds on: last_role_changes, readable_responses
-- Each company's snapshot of each day, from the stored roles, the dumps and the changed companies'
-- responses, with the list of the roles that it holds.
WITH texts AS (
    SELECT org_id, fetched_at, 2 AS precedence, response_id AS id, j FROM readable_responses
    WHERE source = 'roles' AND org_id IN (SELECT org_id FROM last_role_changes)
    UNION ALL
    SELECT j ->> '$.organisasjonsnummer', fetched_at, 1, doc_no, j
    FROM (SELECT *, CASE WHEN json_valid(doc) THEN doc::JSON END AS j FROM role_dump)
), role_groups AS (
    SELECT * EXCLUDE (j), unnest(json_extract(j, '$.rollegrupper[*]')) AS g
    FROM texts WHERE org_id IS NOT NULL
), candidates AS (
    SELECT org_id, timezone('UTC', fetched_at)::DATE AS snapshot_date, fetched_at, precedence, id,
        flatten(list([
            struct_pack(
                role_group := coalesce(nullif(g ->> '$.type.kode', ''), '?'),
                role_type := coalesce(nullif(r ->> '$.type.kode', ''), '?'),
                person_name := nullif(concat_ws(' ',
                    nullif(r ->> '$.person.navn.fornavn', ''),
                    nullif(r ->> '$.person.navn.mellomnavn', ''),
                    nullif(r ->> '$.person.navn.etternavn', '')), ''),
                person_born_on := TRY_CAST(
                    regexp_extract(r ->> '$.person.fodselsdato', '^\d{4}-\d\d-\d\d$') AS DATE),
                holder_org_id := (r ->> '$.enhet.organisasjonsnummer'))
            FOR r IN json_extract(g, '$.roller[*]')])) AS held
    FROM role_groups GROUP BY org_id, fetched_at, precedence, id
    UNION ALL
    SELECT org_id, snapshot_date, max(fetched_at), 0, 0,
        list(struct_pack(role_group, role_type, person_name, person_born_on, holder_org_id))
    FROM stored_roles GROUP BY org_id, snapshot_date
)
SELECT org_id, snapshot_date, fetched_at, held FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY org_id, snapshot_date ORDER BY fetched_at DESC, precedence DESC, id DESC) = 1

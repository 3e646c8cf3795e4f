WITH texts AS (
    SELECT dump_date, doc FROM sub_entity_dump
    UNION ALL BY NAME
    SELECT org_id AS asked_for, fetched_at, response_id, body AS doc FROM sub_entity_responses
    WHERE endpoint = 'lookup' AND http_status = 200 AND transport_error IS NULL
), flat AS (
    SELECT dump_date, asked_for, fetched_at, response_id,
        j ->> '$.organisasjonsnummer' AS org_id,
        j ->> '$.navn' AS name,
        j ->> '$.overordnetEnhet' AS parent_org_id,
        j ->> '$.naeringskode1.kode' AS industry_code,
        TRY_CAST(regexp_extract(j ->> '$.antallAnsatte', '^-?\d+$') AS INTEGER) AS employees,
        TRY_CAST(regexp_extract(j ->> '$.oppstartsdato', '^\d{4}-\d\d-\d\d$') AS DATE) AS started_on,
        j ->> '$.beliggenhetsadresse.postnummer' AS postal_code,
        j ->> '$.beliggenhetsadresse.kommunenummer' AS municipality_code,
        j ->> '$.beliggenhetsadresse.kommune' AS municipality
    FROM (SELECT *, CASE WHEN json_valid(doc) THEN doc::JSON END AS j FROM texts)
), loaded AS (
    SELECT max(dump_date) AS day, coalesce(timezone('UTC', day::TIMESTAMP), '-infinity') AS since
    FROM (SELECT dump_date FROM flat GROUP BY dump_date HAVING count(*) = count(DISTINCT org_id))
), items AS (
    SELECT unnest(json_extract(body, '$._embedded.oppdaterteUnderenheter[*]')) AS c
    FROM sub_entity_responses WHERE endpoint = 'changes' AND json_valid(body)
), changed AS (
    SELECT c ->> '$.organisasjonsnummer' AS org_id,
        TRY_CAST(c ->> '$.oppdateringsid' AS BIGINT) AS last_update_id,
        TRY_CAST(regexp_extract(c ->> '$.dato', '^\d{4}-.*T.*Z$') AS TIMESTAMPTZ) AS changed_at,
        (c ->> '$.endringstype') = 'Sletting' AS is_deletion
    FROM items
    WHERE last_update_id IS NOT NULL AND coalesce(changed_at >= (SELECT since FROM loaded), true)
    QUALIFY row_number() OVER (PARTITION BY org_id ORDER BY last_update_id DESC) = 1
), workplaces AS (
    SELECT flat.* EXCLUDE (dump_date, asked_for, fetched_at, response_id) FROM flat, loaded
    WHERE dump_date = day
        OR org_id = asked_for AND fetched_at >= since AND org_id IN (SELECT org_id FROM changed)
    QUALIFY row_number() OVER (
        PARTITION BY org_id ORDER BY fetched_at DESC NULLS LAST, response_id DESC) = 1
)
SELECT w.*, last_update_id, coalesce(is_deletion, false) AS deleted,
    CASE WHEN is_deletion THEN timezone('UTC', changed_at)::DATE END AS deleted_on,
    e.name AS parent_name, e.org_id IS NULL AS orphan
FROM workplaces w
LEFT JOIN changed USING (org_id)
LEFT JOIN stored_entities e ON e.org_id = parent_org_id

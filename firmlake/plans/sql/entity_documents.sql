-- Builds on: search_hits
-- Every register document as typed columns, wherever it landed.
WITH texts AS (
    SELECT 'dump' AS origin, doc_no AS origin_id, 0 AS hit_no, doc FROM entity_dump
    UNION ALL
    SELECT DISTINCT 'lookup', response_id, 0, body FROM responses WHERE source = 'entities'
    UNION ALL
    SELECT 'search', request_id, hit_no, doc FROM search_hits
), parsed AS (
    SELECT *, CASE WHEN json_valid(doc) THEN doc::JSON END AS j FROM texts
)
SELECT origin, origin_id, hit_no,
    j ->> '$.organisasjonsnummer' AS org_id,
    j ->> '$.navn' AS name,
    j ->> '$.organisasjonsform.kode' AS legal_form,
    j ->> '$.naeringskode1.kode' AS industry_code,
    j ->> '$.naeringskode1.beskrivelse' AS industry_text,
    j ->> '$.institusjonellSektorkode.kode' AS sector_code,
    j ->> '$.forretningsadresse.kommunenummer' AS municipality_code,
    j ->> '$.forretningsadresse.kommune' AS municipality,
    TRY_CAST(regexp_extract(j ->> '$.antallAnsatte', '^-?\d+$') AS INTEGER) AS employees,
    TRY_CAST(regexp_extract(j ->> '$.harRegistrertAntallAnsatte', '^(true|false)$')
        AS BOOLEAN) AS has_employee_count,
    TRY_CAST(regexp_extract(j ->> '$.stiftelsesdato', '^\d{4}-\d\d-\d\d$') AS DATE) AS founded_on,
    TRY_CAST(regexp_extract(j ->> '$.registreringsdatoEnhetsregisteret', '^\d{4}-\d\d-\d\d$')
        AS DATE) AS registered_on,
    TRY_CAST(regexp_extract(j ->> '$.sisteInnsendteAarsregnskap', '^-?\d+$')
        AS INTEGER) AS last_accounts_year,
    TRY_CAST(regexp_extract(j ->> '$.konkurs', '^(true|false)$') AS BOOLEAN) AS bankrupt,
    TRY_CAST(regexp_extract(j ->> '$.underAvvikling', '^(true|false)$')
        AS BOOLEAN) AS in_liquidation,
    TRY_CAST(regexp_extract(j ->> '$.underTvangsavviklingEllerTvangsopplosning', '^(true|false)$')
        AS BOOLEAN) AS in_forced_liquidation,
    TRY_CAST(regexp_extract(j ->> '$.registrertIMvaregisteret', '^(true|false)$')
        AS BOOLEAN) AS in_vat_register,
    TRY_CAST(regexp_extract(j ->> '$.registrertIForetaksregisteret', '^(true|false)$')
        AS BOOLEAN) AS in_business_register,
    TRY_CAST(regexp_extract(j ->> '$.erIKonsern', '^(true|false)$') AS BOOLEAN) AS in_group,
    CASE WHEN json_type(j) = 'OBJECT' THEN json_exists(j, '$.hjemmeside') END AS has_website
FROM parsed

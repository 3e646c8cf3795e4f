WITH items AS (
    SELECT unnest(json_extract(body, '$._embedded.oppdaterteEnheter[*]')) AS c
    FROM api_pages
    WHERE endpoint = 'changes' AND json_valid(body)
)
SELECT DISTINCT
    TRY_CAST(regexp_extract(c ->> '$.oppdateringsid', '^-?\d+$') AS BIGINT) AS update_id,
    TRY_CAST(c ->> '$.dato' AS TIMESTAMPTZ) AS changed_at,
    c ->> '$.organisasjonsnummer' AS org_id,
    c ->> '$.endringstype' AS change_type
FROM items
WHERE update_id IS NOT NULL

WITH lines AS (
    SELECT file_id, fetched_at, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no,
        if(contains(texts[1], ','), ',', ';') AS separator
    FROM (SELECT *, regexp_extract_all(content, '[^\r\n]+') AS texts FROM fx_files)
), records AS (
    SELECT *, [
        trim(field, '"') FOR field IN if(separator = ',',
            regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
            regexp_extract_all(';' || line, ';("[^"]*"|[^;]*)', 1))
    ] AS fields
    FROM lines
), headers AS (
    SELECT file_id, [upper(title) FOR title IN fields] AS titles FROM records WHERE line_no = 1
), observations AS (
    SELECT file_id, fetched_at, line_no,
        nullif(fields[list_position(titles, 'BASE_CUR')], '') AS currency,
        TRY_CAST(regexp_extract(fields[list_position(titles, 'TIME_PERIOD')], '^\d{4}-\d\d-\d\d$')
            AS DATE) AS rate_date,
        coalesce(nullif(fields[list_position(titles, 'UNIT_MULT')], ''), '0') AS exponent,
        TRY_CAST(fields[list_position(titles, 'OBS_VALUE')] AS DOUBLE)
            / pow(10, TRY_CAST(exponent AS DOUBLE)) AS rate
    FROM records
    JOIN headers USING (file_id)
    WHERE line_no > 1 AND list_contains(titles, 'UNIT_MULT')
)
SELECT currency, rate_date, rate, fetched_at
FROM observations
WHERE file_id NOT IN (
    SELECT file_id FROM observations WHERE currency IS NULL OR rate_date IS NULL OR rate IS NULL
)
QUALIFY row_number() OVER (
    PARTITION BY currency, rate_date ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1

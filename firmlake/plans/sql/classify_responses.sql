-- Builds on: readable_responses, flatten_accounts, flatten_roles, landed_years
WITH sizes AS (
    SELECT response_id, count(*)::INTEGER AS size
    FROM (
        SELECT response_id FROM flatten_accounts
        UNION ALL SELECT response_id FROM flatten_roles
        UNION ALL SELECT response_id FROM landed_years
    )
    GROUP BY response_id
), cases AS (
    SELECT *,
        CASE
            WHEN transport_error IS NOT NULL OR http_status IS NULL THEN 'transport'
            WHEN http_status IN (404, 410) THEN 'empty'
            WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http'
            WHEN j IS NULL THEN 'body'
            WHEN size > 0 THEN 'ok'
            WHEN source = 'roles' AND json_array_length(j, '$.rollegrupper') > 0 THEN 'ok'
            ELSE 'empty'
        END AS verdict
    FROM readable_responses
    LEFT JOIN sizes USING (response_id)
    WHERE source IN ('accounts', 'roles', 'filing_years')
)
SELECT response_id, source, org_id, run_id, fetched_at,
    if(verdict IN ('ok', 'empty'), verdict, 'failed') AS status,
    CASE verdict WHEN 'http' THEN http_status END AS http_status,
    CASE verdict
        WHEN 'transport' THEN transport_error
        WHEN 'http' THEN 'HTTP ' || http_status
        WHEN 'body' THEN 'bad body'
    END AS error,
    coalesce(size, 0) AS row_count
FROM cases

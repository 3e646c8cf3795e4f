-- Each response once, with its body in j if it was answered with valid JSON.
SELECT *,
    CASE WHEN http_status BETWEEN 200 AND 299 AND transport_error IS NULL AND json_valid(body)
        THEN body::JSON END AS j,
    row_number() OVER (
        PARTITION BY source, org_id ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_newest
FROM (SELECT DISTINCT * FROM responses)

-- The documents of each search, up to its first missing or empty page.
WITH pages AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j,
        json_extract(j, '$._embedded.enheter[*]') AS docs
    FROM api_pages
    WHERE endpoint = 'search'
    QUALIFY row_number() OVER (
        PARTITION BY request_id, page_no ORDER BY fetched_at DESC, page_id DESC) = 1
), unbroken AS (
    SELECT *, first(TRY_CAST(j ->> '$.page.totalElements' AS BIGINT)) OVER in_order AS total
    FROM pages
    WHERE len(docs) > 0 AND page_no >= 0
    WINDOW in_order AS (PARTITION BY request_id ORDER BY page_no)
    QUALIFY row_number() OVER in_order = page_no + 1
), hits AS (
    SELECT request_id, stratum, page_no, coalesce(total, 0) AS total_hits,
        unnest(docs)::VARCHAR AS doc, generate_subscripts(docs, 1) AS place
    FROM unbroken
)
SELECT *, (row_number() OVER (PARTITION BY request_id ORDER BY page_no, place))::INTEGER AS hit_no
FROM hits

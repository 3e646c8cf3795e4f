-- Builds on: readable_responses, landed_statements
WITH firsts AS (
    SELECT * EXCLUDE (org_id), count(*) OVER (PARTITION BY response_id) AS size
    FROM landed_statements
    QUALIFY item_no = min(item_no) OVER (PARTITION BY response_id)
)
SELECT org_id, stratum, size IS NOT NULL AS found, coalesce(size, 0)::INTEGER AS statements,
    CASE WHEN http_status NOT BETWEEN 200 AND 299 AND http_status NOT IN (404, 410)
        THEN http_status END AS http_error,
    period_end, currency, revenue, operating_profit, net_profit, assets, equity, liabilities,
    equity_and_liabilities, assets - equity_and_liabilities AS assets_gap,
    equity_and_liabilities - (equity + liabilities) AS sum_gap
FROM stored_sample
LEFT JOIN (SELECT * FROM readable_responses WHERE source = 'accounts' AND is_newest) USING (org_id)
LEFT JOIN firsts USING (response_id)

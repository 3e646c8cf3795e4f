-- Builds on: classify_responses, fetch_attempts
SELECT r.run_id, r.source, r.started_at, max(o.fetched_at) AS finished_at, 'ok' AS status,
    count(*) AS outcomes, sum(row_count)::BIGINT AS rows_written,
    count(*) FILTER (o.status = 'failed') AS error_count,
    count(*) FILTER (a.permanent) AS marked_permanent
FROM run_log r
JOIN classify_responses o USING (run_id, source)
LEFT JOIN fetch_attempts a USING (response_id)
WHERE r.status = 'running'
GROUP BY r.run_id, r.source, r.started_at

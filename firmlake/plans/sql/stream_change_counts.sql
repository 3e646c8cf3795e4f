-- Builds on: read_change_feed
SELECT timezone('UTC', changed_at)::DATE AS change_date, change_type, count(*) AS changes
FROM read_change_feed
WHERE changed_at IS NOT NULL AND change_type IS NOT NULL
GROUP BY ALL

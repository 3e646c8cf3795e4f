-- Builds on: read_change_feed
SELECT change_type, count(*) AS changes
FROM read_change_feed
WHERE changed_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00' AND change_type IS NOT NULL
GROUP BY change_type

-- Builds on: classify_responses
-- The fetch status straight after each outcome that is applied.
WITH applied AS (
    SELECT o.*, coalesce(s.failures, 0) AS stored_failures,
        count(*) FILTER (o.status <> 'failed') OVER so_far AS successes,
        coalesce(max(fetched_at) FILTER (o.status <> 'failed') OVER so_far, s.last_ok_at)
            AS last_ok_at
    FROM classify_responses o
    LEFT JOIN stored_status s USING (org_id, source)
    WHERE s.last_attempt_at IS NULL OR fetched_at > s.last_attempt_at
    WINDOW so_far AS (PARTITION BY o.org_id, o.source ORDER BY fetched_at, response_id)
), counted AS (
    SELECT a.*,
        if(successes = 0, stored_failures, 0) + count(*) FILTER (status = 'failed') OVER (
            PARTITION BY org_id, source, successes ORDER BY a.fetched_at, response_id) AS failures,
        (source = 'accounts' AND http_status = 500 AND industry_code[:2] IN ('64', '65')) IS TRUE
            AS unsupported
    FROM applied a
    LEFT JOIN stored_entities USING (org_id)
)
SELECT response_id, org_id, source, status, http_status, failures::INTEGER AS failures,
    unsupported OR failures >= 3 AS permanent,
    if(unsupported, 'unsupported layout', error) AS error,
    fetched_at AS last_attempt_at, last_ok_at
FROM counted

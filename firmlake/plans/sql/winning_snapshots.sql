-- Builds on: classify_responses
-- The roles responses that become a company's snapshot of a day, due or not.
WITH newest AS (
    SELECT response_id, org_id, fetched_at, timezone('UTC', fetched_at)::DATE AS snapshot_date
    FROM classify_responses
    WHERE source = 'roles' AND status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY org_id, snapshot_date ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT * FROM newest n
WHERE NOT EXISTS (
    SELECT 1 FROM stored_roles s
    WHERE s.org_id = n.org_id AND s.snapshot_date = n.snapshot_date AND s.fetched_at > n.fetched_at
)

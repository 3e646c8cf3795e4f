-- Builds on: fetch_attempts
SELECT * EXCLUDE (response_id)
FROM (SELECT * FROM fetch_attempts UNION ALL BY NAME SELECT * FROM stored_status)
QUALIFY row_number() OVER (
    PARTITION BY org_id, source ORDER BY last_attempt_at DESC, response_id DESC) = 1

SELECT asked.source, asked.org_id, industry_code
FROM (
    SELECT org_id, unnest(['accounts', 'roles', 'filing_years']) AS source FROM stored_sample
) asked
LEFT JOIN stored_status USING (org_id, source)
LEFT JOIN stored_entities USING (org_id)
WHERE status IS NULL OR NOT (
    permanent
    OR status IN ('ok', 'empty') AND last_attempt_at >= TIMESTAMPTZ '2026-07-22 12:00:00+00'
)

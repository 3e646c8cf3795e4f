-- Builds on: select_due
SELECT source, org_id, count(DISTINCT response_id) AS responses,
    min(fetched_at) AS first_fetched_at, org_id IN (SELECT org_id FROM stored_sample) AS sampled
FROM responses ANTI JOIN select_due USING (source, org_id)
WHERE source IN ('accounts', 'roles', 'filing_years')
GROUP BY source, org_id

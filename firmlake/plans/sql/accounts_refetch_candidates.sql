-- Builds on: sync_register
SELECT org_id, b.last_accounts_year AS year_before, a.last_accounts_year AS year_after
FROM sync_register a
LEFT JOIN stored_entities b USING (org_id)
WHERE NOT deleted AND a.last_accounts_year IS DISTINCT FROM b.last_accounts_year

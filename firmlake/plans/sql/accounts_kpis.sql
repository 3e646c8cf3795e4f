-- Builds on: enrich_accounts
SELECT count(*) AS statements, avg(balance_flag::INTEGER) AS flagged_share,
    avg((currency IS DISTINCT FROM 'NOK')::INTEGER) AS foreign_share
FROM enrich_accounts

-- Builds on: enrich_accounts
SELECT org_id, fiscal_year, accounts_type, name, stratum, assets, balance_gap, currency
FROM enrich_accounts
WHERE balance_flag

-- Builds on: flatten_accounts, select_due
WITH versions AS (
    SELECT * FROM stored_accounts
    UNION ALL BY NAME
    SELECT * FROM flatten_accounts
    WHERE org_id IN (SELECT org_id FROM select_due WHERE source = 'accounts')
)
SELECT * EXCLUDE (response_id, item_no), assets - (equity + liabilities) AS balance_gap,
    coalesce(abs(balance_gap) / greatest(abs(assets), 1) > 0.001, false) AS balance_flag
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY org_id, fiscal_year, accounts_type
    ORDER BY fetched_at DESC, response_id DESC NULLS LAST, item_no DESC) = 1

WITH entities AS (
    SELECT avg((COLUMNS([
        'name', 'legal_form', 'industry_code', 'sector_code', 'municipality_code', 'founded_on',
        'registered_on', 'last_accounts_year', 'employees'
    ]) IS NOT NULL)::INTEGER)
    FROM stored_entities
), accounts AS (
    SELECT avg((COLUMNS([
        'revenue', 'operating_profit', 'net_profit', 'assets', 'equity', 'liabilities'
    ]) IS NOT NULL)::INTEGER)
    FROM stored_accounts
)
SELECT 'entities' AS dataset, * FROM entities UNPIVOT INCLUDE NULLS (share FOR field IN (*))
UNION ALL
SELECT 'accounts', * FROM accounts UNPIVOT INCLUDE NULLS (share FOR field IN (*))

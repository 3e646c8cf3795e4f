-- Builds on: accounts_in_nok, enrich_accounts
WITH statements AS (
    SELECT *, rate IS NOT NULL AND NOT balance_flag AS is_usable
    FROM accounts_in_nok
    JOIN enrich_accounts USING (org_id, fiscal_year, accounts_type)
    WHERE accounts_type = 'SELSKAP'
)
SELECT coalesce(industry_code[:2], 'unknown') AS division, fiscal_year, count(*) AS statements,
    count(*) FILTER (is_usable) AS usable,
    sum(revenue_nok) FILTER (is_usable) AS revenue_nok,
    sum(net_profit_nok) FILTER (is_usable) AS net_profit_nok,
    sum(assets_nok) FILTER (is_usable) AS assets_nok
FROM statements
GROUP BY ALL

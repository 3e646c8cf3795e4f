-- Builds on: report_readings
WITH in_currency AS (
    SELECT * FROM report_readings
    QUALIFY currency IS NOT DISTINCT FROM first_value(currency) OVER (
        PARTITION BY org_id, year, accounts_type ORDER BY currency IS NULL, place)
), statements AS (
    PIVOT in_currency ON figure IN (
        'revenue', 'operating_profit', 'pretax_profit', 'net_profit', 'assets', 'fixed_assets',
        'current_assets', 'equity', 'paid_in_equity', 'retained_equity', 'liabilities',
        'current_liabilities', 'long_term_liabilities', 'equity_and_liabilities')
    USING arg_min(amount, place) GROUP BY org_id, year, accounts_type, currency
)
SELECT * RENAME (year AS fiscal_year), assets - (equity + liabilities) AS balance_gap,
    coalesce(abs(balance_gap) / greatest(abs(assets), 1) > 0.001, false) AS balance_flag
FROM statements

-- Builds on: load_fx_rates
WITH priced AS (
    SELECT a.*, r.rate_date, if(a.currency = 'NOK', 1, r.rate) AS rate
    FROM stored_accounts a
    ASOF LEFT JOIN (SELECT * FROM load_fx_rates WHERE currency <> 'NOK') r
        ON r.currency = a.currency AND r.rate_date <= a.period_end
)
SELECT org_id, fiscal_year, accounts_type, currency, rate_date, rate,
    revenue * rate AS revenue_nok, operating_profit * rate AS operating_profit_nok,
    net_profit * rate AS net_profit_nok, assets * rate AS assets_nok,
    equity * rate AS equity_nok, liabilities * rate AS liabilities_nok
FROM priced

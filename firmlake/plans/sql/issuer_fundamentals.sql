-- Builds on: link_issuers, accounts_in_nok, prices_to_long
SELECT l.ticker, fiscal_year, org_id, period_end, revenue_nok, net_profit_nok, equity_nok,
    trade_date AS price_date, close
FROM link_issuers l
JOIN stored_accounts USING (org_id)
JOIN accounts_in_nok USING (org_id, fiscal_year, accounts_type)
ASOF LEFT JOIN prices_to_long p ON p.ticker = l.ticker AND trade_date <= period_end
WHERE exact_match AND accounts_type = 'SELSKAP'

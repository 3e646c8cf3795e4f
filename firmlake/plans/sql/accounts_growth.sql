-- Builds on: accounts_in_nok
SELECT org_id, a.fiscal_year, accounts_type, a.revenue_nok, b.revenue_nok AS previous_revenue_nok,
    CASE WHEN b.revenue_nok > 0 THEN a.revenue_nok / b.revenue_nok END AS revenue_factor,
    a.net_profit_nok, b.net_profit_nok AS previous_net_profit_nok
FROM accounts_in_nok a
JOIN accounts_in_nok b USING (org_id, accounts_type)
WHERE b.fiscal_year = a.fiscal_year - 1

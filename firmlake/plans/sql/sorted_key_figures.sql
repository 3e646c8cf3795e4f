-- The ordered values among which approx_key_figure_quantiles picks.
SELECT fiscal_year, figure, list(amount ORDER BY amount) AS amounts
FROM stored_accounts UNPIVOT (amount FOR figure IN (revenue, net_profit, assets))
WHERE accounts_type = 'SELSKAP' AND currency = 'NOK'
GROUP BY ALL

SELECT field, value, count(*) AS statements
FROM stored_accounts UNPIVOT (value FOR field IN (currency, accounting_rules, layout))
GROUP BY ALL

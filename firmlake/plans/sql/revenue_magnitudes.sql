SELECT floor(log10(revenue))::INTEGER AS magnitude, count(*) AS statements
FROM stored_accounts
WHERE revenue > 0
GROUP BY ALL

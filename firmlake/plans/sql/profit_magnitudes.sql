SELECT (sign(net_profit) * floor(log10(abs(net_profit))))::INTEGER AS magnitude,
    count(*) AS statements
FROM stored_accounts
WHERE abs(net_profit) >= 1000
GROUP BY ALL

WITH binned AS (
    SELECT least(floor((least(greatest(equity / assets, -1), 1.5) + 1) * 20), 49)::INTEGER AS bin
    FROM stored_accounts
    WHERE equity IS NOT NULL AND assets > 0
)
SELECT bin, (bin - 20) / 20 AS bin_from, (bin - 19) / 20 AS bin_to, count(*) AS statements
FROM binned
GROUP BY bin

WITH sheets AS (
    SELECT *, assets - (equity + liabilities) AS gap, greatest(abs(assets), 1) AS size
    FROM stored_accounts
)
SELECT
    CASE WHEN gap IS NULL THEN 'incomplete' WHEN abs(gap) / size > 0.001 THEN 'material'
        WHEN abs(gap) > 1 THEN 'rounded' ELSE 'exact' END AS verdict,
    count(*) AS statements,
    count(*) FILTER (abs(assets - (fixed_assets + current_assets)) / size > 0.001) AS assets_off,
    count(*) FILTER (abs(equity - (paid_in_equity + retained_equity)) / size > 0.001) AS equity_off,
    count(*) FILTER (
        abs(liabilities - (current_liabilities + long_term_liabilities)) / size > 0.001
    ) AS liabilities_off,
    count(*) FILTER (
        abs(equity_and_liabilities - (equity + liabilities)) / size > 0.001
    ) AS equity_and_liabilities_off
FROM sheets
GROUP BY verdict

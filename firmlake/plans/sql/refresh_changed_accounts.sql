-- Builds on: accounts_refetch_candidates, flatten_accounts, advance_fetch_status
WITH merged AS (
    SELECT *, bool_or(response_id IS NULL) OVER statement AS was_stored
    FROM (FROM stored_accounts UNION ALL BY NAME FROM flatten_accounts)
    WINDOW statement AS (PARTITION BY org_id, fiscal_year, accounts_type)
    QUALIFY row_number() OVER (
        statement ORDER BY fetched_at DESC, response_id DESC NULLS LAST, item_no DESC) = 1
)
SELECT org_id, year_after,
    count(*) FILTER (NOT was_stored) AS added,
    count(response_id) FILTER (was_stored) AS replaced,
    count(*) FILTER (abs(assets - (equity + liabilities)) / greatest(abs(assets), 1) > 0.001)
        AS flagged,
    max(fiscal_year) AS newest_year,
    CASE
        WHEN year_after IS NULL OR bool_or(fiscal_year = year_after) THEN 'done'
        WHEN bool_or(permanent) THEN 'given_up'
        ELSE 'pending'
    END AS state
FROM accounts_refetch_candidates
LEFT JOIN merged USING (org_id)
LEFT JOIN (SELECT org_id, permanent FROM advance_fetch_status WHERE source = 'accounts') USING (org_id)
GROUP BY org_id, year_after

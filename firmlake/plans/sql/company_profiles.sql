WITH figures AS (
    SELECT * FROM stored_accounts
    WHERE accounts_type = 'SELSKAP'
    QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY org_id)
), boards AS (
    SELECT org_id, snapshot_date,
        count(*) FILTER (role_group = 'STYR' AND role_type <> 'VARA') AS board_size
    FROM stored_roles
    GROUP BY org_id, snapshot_date
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY org_id)
)
SELECT org_id, name, legal_form, employees, stratum, fiscal_year, currency, revenue, net_profit,
    snapshot_date, board_size,
    (SELECT count(*) FROM stored_filings f WHERE f.org_id = e.org_id) AS filed_years
FROM stored_entities e
LEFT JOIN stored_sample USING (org_id)
LEFT JOIN figures USING (org_id)
LEFT JOIN boards USING (org_id)

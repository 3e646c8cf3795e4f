SELECT org_id, fiscal_year, stratum
FROM stored_filings f
JOIN stored_sample USING (org_id)
WHERE NOT EXISTS (
    SELECT 1 FROM stored_accounts a
    WHERE a.org_id = f.org_id AND a.fiscal_year = f.fiscal_year AND accounts_type = 'SELSKAP'
)

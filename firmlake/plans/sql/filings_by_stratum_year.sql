SELECT stratum, fiscal_year, count(DISTINCT org_id) AS companies
FROM stored_filings
JOIN stored_sample USING (org_id)
GROUP BY ALL

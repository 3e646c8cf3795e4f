SELECT org_id, coalesce(e.name, org_id) AS name,
    list(fiscal_year ORDER BY fiscal_year DESC) AS fiscal_years
FROM stored_sample
JOIN stored_filings USING (org_id)
LEFT JOIN stored_entities e USING (org_id)
GROUP BY ALL

SELECT org_id, fiscal_year FROM stored_filings SEMI JOIN stored_sample USING (org_id)

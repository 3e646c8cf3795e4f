SELECT org_id, fiscal_year, accounts_type, currency, assets, equity, liabilities,
    assets - (equity + liabilities) AS balance_gap,
    coalesce(abs(balance_gap) / greatest(abs(assets), 1) > 0.001, false) AS balance_flag,
    stratum, rule, name, industry_code, legal_form
FROM stored_accounts
LEFT JOIN stored_sample USING (org_id)
LEFT JOIN stored_entities USING (org_id)

SELECT source, org_id, name, industry_code, http_status, error
FROM stored_status
LEFT JOIN stored_entities USING (org_id)
WHERE permanent

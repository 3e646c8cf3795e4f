SELECT unnest(['parquet', 'csv', 'json']) AS format, org_id, name, legal_form, industry_code,
    municipality_code, employees, founded_on, bankrupt, fetched_at
FROM stored_entities

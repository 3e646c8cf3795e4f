SELECT count(DISTINCT org_id) AS companies, count(*) / nullif(companies, 0) AS years_per_company,
    min(fiscal_year) AS oldest_year,
    companies / (SELECT nullif(count(*), 0) FROM stored_sample) AS sample_share
FROM stored_filings

-- Builds on: search_hits, entity_documents
SELECT stratum, count(*) AS hits,
    count(industry_code) / count(*) AS industry_share,
    count(last_accounts_year) / count(*) AS accounts_share,
    avg(has_employee_count::INTEGER) AS employee_count_share,
    avg(bankrupt::INTEGER) AS bankrupt_share
FROM search_hits h
JOIN entity_documents e ON origin = 'search' AND origin_id = request_id AND e.hit_no = h.hit_no
WHERE stratum IS NOT NULL
GROUP BY stratum

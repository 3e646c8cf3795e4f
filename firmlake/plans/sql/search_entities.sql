WITH hits AS (
    SELECT 'by_name' AS search_name, * FROM stored_entities WHERE contains(lower(name), 'sjømat')
    UNION ALL
    SELECT 'by_size', * FROM stored_entities
    WHERE legal_form IN ('AS', 'ASA') AND coalesce(employees, 0) BETWEEN 0 AND 9
    UNION ALL
    SELECT 'by_place', * FROM stored_entities
    WHERE municipality_code = '0361' AND industry_code LIKE '4%' AND NOT bankrupt
        AND registered_on BETWEEN DATE '2010-01-01' AND DATE '2025-12-31'
    UNION ALL
    SELECT 'by_id', * FROM stored_entities SEMI JOIN stored_sample USING (org_id)
)
SELECT search_name, org_id, name, legal_form, employees FROM hits

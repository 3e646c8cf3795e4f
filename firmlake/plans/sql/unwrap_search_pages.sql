-- Builds on: search_hits, entity_documents
SELECT request_id, h.hit_no, stratum, page_no, org_id, name, legal_form, total_hits
FROM search_hits h
JOIN entity_documents e ON origin = 'search' AND origin_id = request_id AND e.hit_no = h.hit_no

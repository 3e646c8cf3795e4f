-- Builds on: prices_to_long, link_issuers
SELECT prices_to_long.*, CASE WHEN exact_match THEN org_id END AS org_id
FROM prices_to_long JOIN link_issuers USING (ticker)

-- Builds on: flatten_entities
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY dump_date, org_id) AS copy FROM flatten_entities
)
SELECT dump_date, count(*) AS documents,
    count(*) - count(has_website) AS unreadable,
    count(*) - count(org_id) AS missing_org_id,
    count(*) - count(name) AS missing_name,
    count(*) - count(legal_form) AS missing_legal_form,
    count(org_id) FILTER (copy = 2) AS repeated_keys,
    count(org_id) FILTER (copy > 1) AS surplus_rows,
    missing_org_id + missing_name + missing_legal_form + surplus_rows = 0 AS sound
FROM numbered
GROUP BY dump_date

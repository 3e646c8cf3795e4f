-- Builds on: holder_links
WITH RECURSIVE ties (a, b) AS (
    SELECT org_id, holder_org_id FROM holder_links
    UNION
    SELECT holder_org_id, org_id FROM holder_links
), relatives (org_id, other) AS (
    SELECT a, a FROM ties
    UNION
    SELECT org_id, b FROM relatives JOIN ties ON a = other
)
SELECT org_id, min(other) AS group_id, count(*) AS group_size FROM relatives GROUP BY org_id

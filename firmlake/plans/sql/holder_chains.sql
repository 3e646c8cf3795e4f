-- Builds on: holder_links
WITH RECURSIVE chains (org_id, top_org_id, depth) USING KEY (org_id, top_org_id) AS (
    SELECT org_id, holder_org_id, 1
    FROM holder_links
    WHERE holder_org_id NOT IN (SELECT org_id FROM holder_links)
    UNION ALL
    SELECT DISTINCT link.org_id, chains.top_org_id, chains.depth + 1
    FROM chains
    JOIN holder_links link ON link.holder_org_id = chains.org_id
    ANTI JOIN recurring.chains seen
        ON seen.org_id = link.org_id AND seen.top_org_id = chains.top_org_id
)
SELECT * FROM chains

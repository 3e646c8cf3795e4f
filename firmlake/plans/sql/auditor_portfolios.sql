-- Builds on: serving_roles
WITH engagements AS (
    SELECT DISTINCT role_group, holder_org_id, org_id
    FROM serving_roles
    WHERE role_group IN ('REVI', 'REGN') AND holder_org_id IS NOT NULL
)
SELECT role_group, holder_org_id, firm.name AS holder_name, count(*) AS clients,
    coalesce(sum(client.employees), 0)::BIGINT AS client_employees,
    count(*) / sum(count(*)) OVER (PARTITION BY role_group) AS market_share
FROM engagements
LEFT JOIN stored_entities client USING (org_id)
LEFT JOIN stored_entities firm ON firm.org_id = holder_org_id
GROUP BY role_group, holder_org_id, firm.name

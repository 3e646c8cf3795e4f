-- Builds on: serving_roles
SELECT DISTINCT org_id, holder_org_id
FROM serving_roles
WHERE holder_org_id <> org_id AND role_group NOT IN ('REVI', 'REGN')

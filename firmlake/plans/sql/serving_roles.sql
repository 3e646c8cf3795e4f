-- The roles in each company's newest snapshot whose holders have not resigned.
SELECT * FROM stored_roles
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY org_id) AND resigned IS NOT TRUE

-- Builds on: staff_bands
WITH strata AS (
    SELECT unnest([
        'AS', 'ASA', 'ENK', 'ANS', 'DA', 'NUF', 'SA', 'STI', 'FLI', 'KS', 'SAM', 'KOMM',
        'AS 0', 'AS 1-9', 'AS 10-49', 'AS 50-249', 'AS 250+'
    ]) AS stratum
), members AS (
    SELECT org_id, legal_form AS stratum FROM stored_entities
    UNION ALL
    SELECT org_id, 'AS ' || band FROM staff_bands WHERE legal_form = 'AS'
)
SELECT stratum, count(org_id) AS entities FROM strata LEFT JOIN members USING (stratum) GROUP BY ALL

-- Builds on: serving_roles
WITH RECURSIVE seats AS (
    SELECT org_id, min(org_id) OVER (PARTITION BY person_name, person_born_on) AS first_board
    FROM serving_roles
    WHERE role_group = 'STYR' AND is_person
        AND person_name IS NOT NULL AND person_born_on IS NOT NULL
), ties (a, b) AS (
    SELECT org_id, first_board FROM seats UNION SELECT first_board, org_id FROM seats
), labels (org_id, network_id) USING KEY (org_id) AS (
    SELECT DISTINCT org_id, org_id FROM seats
    UNION ALL
    SELECT b, min(labels.network_id)
    FROM labels
    JOIN ties ON a = labels.org_id
    JOIN recurring.labels known ON known.org_id = b AND labels.network_id < known.network_id
    GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY network_id) AS network_size FROM labels

-- Builds on: dump_violations
WITH workplaces AS (
    SELECT dump_date, CASE WHEN json_valid(doc) THEN doc ->> '$.organisasjonsnummer' END AS org_id
    FROM sub_entity_dump
), dumps AS (
    SELECT 'entities' AS register, dump_date, documents, sound FROM dump_violations
    UNION ALL
    SELECT 'sub_entities', dump_date, count(*), count(*) = count(DISTINCT org_id)
    FROM workplaces GROUP BY dump_date
)
SELECT register, dump_date, documents,
    CASE
        WHEN NOT sound THEN 'rejected'
        WHEN dump_date = max(dump_date) OVER (PARTITION BY register, sound) THEN 'loaded'
        ELSE 'superseded'
    END AS state
FROM dumps

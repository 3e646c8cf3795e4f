-- Builds on: load_sub_entities, counties
SELECT coalesce(here.county, 'Unknown') AS county,
    coalesce(w.industry_code[:2], 'Unknown') AS division,
    count(*) AS workplaces,
    count(*) FILTER (w.employees >= 0) AS counted,
    coalesce(sum(w.employees) FILTER (w.employees >= 0), 0)::BIGINT AS employees,
    count(DISTINCT e.org_id) AS companies,
    coalesce(sum(w.employees) FILTER (w.employees >= 0 AND here.county <> seat.county), 0)::BIGINT
        AS employees_seated_elsewhere
FROM load_sub_entities w
LEFT JOIN stored_entities e ON e.org_id = parent_org_id
LEFT JOIN counties here ON here.code = w.municipality_code[:2]
LEFT JOIN counties seat ON seat.code = e.municipality_code[:2]
WHERE NOT deleted
GROUP BY 1, 2

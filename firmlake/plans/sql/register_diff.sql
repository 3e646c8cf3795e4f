-- Builds on: load_register
WITH sides AS (
    SELECT org_id, a.doc AS before, b.doc AS after
    FROM (SELECT org_id, to_json(s) AS doc FROM stored_entities s) a
    FULL JOIN (SELECT org_id, to_json(l) AS doc FROM load_register l) b USING (org_id)
), compared AS (
    SELECT org_id,
        CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END
            AS change_kind,
        list_sort([
            field FOR field IN coalesce(list_intersect(json_keys(before), json_keys(after)), [])
            IF (before ->> field) IS DISTINCT FROM (after ->> field)
        ]) AS changed_fields
    FROM sides
)
SELECT * FROM compared WHERE change_kind <> 'changed' OR len(changed_fields) > 0

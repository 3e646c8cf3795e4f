-- Builds on: sample_rules
WITH taken AS (
    SELECT org_id, rule_no, rule
    FROM stored_entities
    JOIN sample_rules USING (legal_form)
    WHERE (coalesce(employees, 0) BETWEEN fewest AND most) IS NOT FALSE
    QUALIFY (row_number() OVER (PARTITION BY rule ORDER BY md5(org_id)) <= quota) IS NOT FALSE
)
SELECT org_id, arg_min(rule, rule_no) AS stratum, arg_min(rule, rule_no) AS rule,
    TIMESTAMPTZ '2026-08-21 12:00:00+00' AS selected_at
FROM taken
GROUP BY org_id

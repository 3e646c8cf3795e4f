-- The standard sample rules; a null bound or quota means none.
SELECT * FROM (VALUES
    (1, 'asa-alle', 'ASA', NULL, NULL, NULL),
    (2, 'as-250plus', 'AS', 250, NULL, 385),
    (3, 'as-50-249', 'AS', 50, 249, 400),
    (4, 'as-10-49', 'AS', 10, 49, 400),
    (5, 'as-1-9', 'AS', 1, 9, 300),
    (6, 'as-0', 'AS', NULL, 0, 300)
) AS rules (rule_no, rule, legal_form, fewest, most, quota)

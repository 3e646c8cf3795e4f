SELECT count(*) AS entities,
    avg((bankrupt IS TRUE)::INTEGER) AS bankrupt_share,
    avg((in_liquidation IS TRUE)::INTEGER) AS liquidation_share,
    avg((in_forced_liquidation IS TRUE)::INTEGER) AS forced_liquidation_share,
    avg((has_employee_count IS TRUE)::INTEGER) AS employee_count_share
FROM stored_entities

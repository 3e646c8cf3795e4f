SELECT org_id, stratum
FROM stored_sample
QUALIFY stratum = 'asa-alle' OR row_number() OVER (PARTITION BY stratum ORDER BY org_id) <= 100

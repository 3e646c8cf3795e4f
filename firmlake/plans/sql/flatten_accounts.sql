-- Builds on: landed_statements
SELECT * EXCLUDE (s) FROM landed_statements WHERE fiscal_year IS NOT NULL

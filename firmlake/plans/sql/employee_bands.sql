-- Builds on: staff_bands
SELECT band, sort_key, count(*) AS entities FROM staff_bands WHERE has_employee_count GROUP BY ALL

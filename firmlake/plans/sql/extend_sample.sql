-- Builds on: draw_sample
SELECT *, false AS added FROM stored_sample
UNION ALL BY NAME
SELECT *, true AS added FROM draw_sample ANTI JOIN stored_sample USING (org_id)

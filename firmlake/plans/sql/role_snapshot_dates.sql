SELECT DISTINCT snapshot_date FROM stored_roles

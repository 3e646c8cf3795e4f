-- Builds on: sync_register
SELECT * FROM sync_register

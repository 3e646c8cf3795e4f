-- Builds on: advance_fetch_status
SELECT * FROM advance_fetch_status

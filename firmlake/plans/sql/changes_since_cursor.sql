-- Builds on: read_change_feed
SELECT *, max(update_id) OVER () AS next_cursor FROM read_change_feed WHERE update_id > 5000000000

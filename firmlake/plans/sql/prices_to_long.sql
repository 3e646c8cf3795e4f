-- Builds on: trading_days
SELECT * FROM trading_days WHERE close IS NOT NULL

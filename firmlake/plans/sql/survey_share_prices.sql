-- Builds on: trading_days
WITH series AS (
    SELECT ticker, count(trade_date)::INTEGER AS day_count, min(trade_date) AS first_date,
        max(trade_date) AS last_date, count(close) AS closes, count(volume) AS volumes
    FROM issuer_quotes
    LEFT JOIN trading_days USING (ticker)
    GROUP BY ticker
)
SELECT ticker, day_count, first_date, last_date,
    len([d FOR d IN generate_series(first_date, last_date, INTERVAL 1 DAY) IF isodow(d) < 6])::INT
        - day_count AS missing_weekdays,
    closes / nullif(day_count, 0) AS close_share, volumes / nullif(day_count, 0) AS volume_share
FROM series

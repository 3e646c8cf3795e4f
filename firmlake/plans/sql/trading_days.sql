-- Each ticker's bars that have a date and a value, the last of each date.
WITH bars AS (
    SELECT ticker, unnest(bars, recursive := true), generate_subscripts(bars, 1) AS place
    FROM issuer_quotes
)
SELECT * EXCLUDE (place)
FROM bars
WHERE trade_date IS NOT NULL AND coalesce(open, high, low, close, volume) IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY ticker, trade_date)

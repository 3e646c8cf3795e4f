-- Builds on: load_fx_rates
SELECT coalesce(list(DISTINCT currency ORDER BY currency), []) AS currencies,
    year(min(rate_date))::INTEGER AS first_year, year(max(rate_date))::INTEGER AS last_year,
    max(fetched_at) AS last_fetched_at
FROM load_fx_rates

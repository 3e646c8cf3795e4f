-- Builds on: load_fx_rates
SELECT currency, max(rate_date) AS rate_date, arg_max(rate, rate_date) AS rate,
    year(min(rate_date))::INTEGER AS first_year, year(max(rate_date))::INTEGER AS last_year,
    max(fetched_at) AS last_fetched_at
FROM load_fx_rates
GROUP BY currency

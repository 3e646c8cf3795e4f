-- Builds on: load_fx_rates
SELECT currency, rate_date, rate
FROM load_fx_rates
WHERE currency IN ('USD', 'EUR') AND year(rate_date) BETWEEN 2020 AND 2025

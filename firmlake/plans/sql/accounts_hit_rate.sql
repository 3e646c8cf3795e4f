-- Builds on: survey_accounts
SELECT stratum, count(*) AS companies, avg(found::INTEGER) AS found_share,
    count(http_error) AS http_errors
FROM survey_accounts
GROUP BY stratum

-- Builds on: survey_filings
SELECT stratum, count(*) AS companies, avg((year_count > 0)::INTEGER) AS filed_share,
    avg(year_count) AS mean_years, max(year_count) AS max_years, min(first_year) AS oldest_year
FROM survey_filings
GROUP BY stratum

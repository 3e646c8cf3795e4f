-- Builds on: readable_responses, landed_years
SELECT u.org_id, stratum, count(fiscal_year)::INTEGER AS year_count,
    min(fiscal_year) AS first_year, max(fiscal_year) AS last_year
FROM stored_sample u
LEFT JOIN readable_responses r ON r.org_id = u.org_id AND source = 'filing_years' AND is_newest
LEFT JOIN landed_years USING (response_id)
GROUP BY ALL

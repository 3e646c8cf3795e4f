-- Builds on: readable_responses
-- The distinct valid years in each filing-years response.
SELECT DISTINCT response_id, org_id, fetched_at, item::INTEGER AS fiscal_year
FROM (SELECT *, unnest(j ->> '$[*]') AS item FROM readable_responses WHERE source = 'filing_years')
WHERE regexp_full_match(item, '[0-9]{1,4}')

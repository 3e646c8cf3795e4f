-- Builds on: survey_accounts
SELECT count(*) AS companies, count(assets_gap) AS with_gap,
    avg((abs(assets_gap) > 1)::INTEGER) AS off_share, max(abs(assets_gap)) AS max_gap
FROM survey_accounts
WHERE found

-- Builds on: survey_roles
SELECT group_codes, (row_number() OVER (ORDER BY count(*) DESC, group_codes))::INTEGER AS rank,
    count(*) AS companies
FROM survey_roles
WHERE found
GROUP BY group_codes
QUALIFY rank <= 12

SELECT division, (row_number() OVER (ORDER BY count(*) DESC, division))::INTEGER AS rank,
    count(*) AS entities, min(industry_text) AS example
FROM (SELECT *, industry_code[:2] AS division FROM stored_entities WHERE industry_code IS NOT NULL)
GROUP BY division
QUALIFY rank <= 20

-- Builds on: entities_with_county
SELECT county, count(*) AS entities FROM entities_with_county GROUP BY county

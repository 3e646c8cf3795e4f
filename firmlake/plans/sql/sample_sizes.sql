SELECT rule, count(*) AS companies FROM stored_sample GROUP BY ROLLUP (rule) HAVING count(*) > 0

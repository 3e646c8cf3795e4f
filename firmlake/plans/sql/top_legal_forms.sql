SELECT legal_form, (row_number() OVER (ORDER BY count(*) DESC, legal_form))::INTEGER AS rank,
    count(*) AS entities
FROM stored_entities
GROUP BY legal_form
QUALIFY rank <= 15

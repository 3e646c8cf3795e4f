SELECT source, status, permanent, count(*) AS companies FROM stored_status GROUP BY ALL

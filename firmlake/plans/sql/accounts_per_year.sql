SELECT fiscal_year, count(*) AS statements FROM stored_accounts GROUP BY fiscal_year

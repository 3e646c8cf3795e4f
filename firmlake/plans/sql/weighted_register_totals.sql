-- Builds on: staff_bands, accounts_in_nok, enrich_accounts
WITH filers AS (
    SELECT org_id, if(legal_form = 'AS', 'AS ' || band, legal_form) AS stratum,
        unnest(['revenue', 'operating_profit', 'net_profit', 'assets', 'equity', 'liabilities'])
            AS figure
    FROM staff_bands WHERE last_accounts_year >= 2024
), usable AS (
    SELECT org_id, COLUMNS('(.*)_nok') AS '\1'
    FROM accounts_in_nok
    JOIN enrich_accounts USING (org_id, fiscal_year, accounts_type)
    WHERE fiscal_year = 2024 AND accounts_type = 'SELSKAP' AND NOT balance_flag
        AND org_id IN (SELECT org_id FROM stored_sample)
), answers AS (
    UNPIVOT usable ON COLUMNS(* EXCLUDE (org_id)) INTO NAME figure VALUE amount
)
SELECT stratum, figure, count(*) AS population, count(amount) AS respondents,
    avg(amount) AS mean_nok, population * mean_nok AS total_nok,
    CASE
        WHEN respondents = population THEN 0
        WHEN respondents >= 2
            THEN population * sqrt((1 - respondents / population) * var_samp(amount) / respondents)
    END AS standard_error_nok
FROM filers LEFT JOIN answers USING (org_id, figure)
GROUP BY stratum, figure

-- Builds on: filings_by_stratum_year
WITH shares AS (
    SELECT stratum, 'y' || fiscal_year AS year,
        companies / (SELECT count(*) FROM stored_sample s WHERE s.stratum = f.stratum) AS share
    FROM filings_by_stratum_year f
)
SELECT * FROM shares PIVOT (max(share) FOR year IN (
    'y2011', 'y2012', 'y2013', 'y2014', 'y2015', 'y2016', 'y2017', 'y2018',
    'y2019', 'y2020', 'y2021', 'y2022', 'y2023', 'y2024', 'y2025'
))

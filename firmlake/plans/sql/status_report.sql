-- Builds on: load_fx_rates, latest_run_per_source
WITH stats (source, row_count, date_from, date_to) AS (
    SELECT 'entities', count(*), min(registered_on), max(registered_on) FROM stored_entities
    UNION ALL
    SELECT 'sample', count(*), min(day), max(day)
    FROM (SELECT timezone('UTC', selected_at)::DATE AS day FROM stored_sample)
    UNION ALL
    SELECT 'accounts', count(*), min(period_start), max(period_end) FROM stored_accounts
    UNION ALL
    SELECT 'roles', count(*), min(snapshot_date), max(snapshot_date) FROM stored_roles
    UNION ALL
    SELECT 'filing_years', count(*),
        make_date(min(fiscal_year), 1, 1), make_date(max(fiscal_year), 12, 31)
    FROM stored_filings
    UNION ALL
    SELECT 'fx_rates', count(*), min(rate_date), max(rate_date) FROM load_fx_rates
)
SELECT stats.*, run_id AS last_run_id, status AS last_status, started_at AS last_started_at,
    finished_at AS last_finished_at, rows_written AS last_rows_written,
    error_count AS last_error_count
FROM stats
LEFT JOIN latest_run_per_source USING (source)

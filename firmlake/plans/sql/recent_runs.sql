SELECT run_id, (row_number() OVER (ORDER BY started_at DESC, run_id DESC))::INTEGER AS rank, source,
    strftime(timezone('Europe/Oslo', started_at), '%d.%m.%Y %H:%M') AS started_local,
    strftime(timezone('Europe/Oslo', finished_at), '%d.%m.%Y %H:%M') AS finished_local,
    status, rows_written, error_count
FROM run_log
QUALIFY rank <= 30

WITH snapshots AS (
    SELECT org_id, snapshot_date,
        count(*) FILTER (serving AND role_group = 'STYR' AND role_type <> 'VARA') AS board_size,
        bool_or(serving AND role_group = 'DAGL') AS has_manager,
        min(holder_org_id) FILTER (serving AND role_group = 'REVI') AS auditor_org_id
    FROM (SELECT *, resigned IS NOT TRUE AS serving FROM stored_roles)
    GROUP BY ALL
)
SELECT a.org_id, fiscal_year, s.* EXCLUDE (org_id)
FROM stored_accounts a
ASOF LEFT JOIN snapshots s ON s.org_id = a.org_id AND snapshot_date <= period_end
WHERE accounts_type = 'SELSKAP'

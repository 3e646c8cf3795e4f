-- Builds on: sync_register
WITH flags AS (
    SELECT org_id, a.name, last_update_id,
        unnest(['bankrupt', 'in_liquidation', 'in_forced_liquidation']) AS flag,
        unnest([a.bankrupt, a.in_liquidation, a.in_forced_liquidation]) AS after,
        unnest([b.bankrupt, b.in_liquidation, b.in_forced_liquidation]) AS before
    FROM sync_register a
    LEFT JOIN stored_entities b USING (org_id)
)
SELECT org_id, flag, if(after, 'entered', 'left') AS direction, name, last_update_id
FROM flags
WHERE (after IS TRUE) <> (before IS TRUE)

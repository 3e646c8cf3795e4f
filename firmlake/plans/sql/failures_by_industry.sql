SELECT source, coalesce(left(industry_code, 2), 'unknown') AS division, count(*) AS attempted,
    count(*) FILTER (status = 'failed') AS failed, count(*) FILTER (permanent) AS given_up,
    failed / attempted AS failed_share
FROM stored_status LEFT JOIN stored_entities USING (org_id)
GROUP BY source, division

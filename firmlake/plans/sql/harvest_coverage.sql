SELECT source, (SELECT count(*) FROM stored_sample) AS sample_size,
    count(*) FILTER (status = 'ok') / (SELECT nullif(count(*), 0) FROM stored_sample) AS ok_share,
    count(*) FILTER (permanent) AS permanent_count
FROM (VALUES ('accounts'), ('roles'), ('filing_years')) AS sources (source)
LEFT JOIN (SELECT * FROM stored_status SEMI JOIN stored_sample USING (org_id)) USING (source)
GROUP BY source

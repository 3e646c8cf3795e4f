SELECT stratum, if(permanent, 'permanent failure', coalesce(status, 'not attempted')) AS label,
    count(*) AS companies
FROM stored_sample u
LEFT JOIN stored_status s ON s.org_id = u.org_id AND source = 'accounts'
GROUP BY ALL

SELECT CASE referrer WHEN '' THEN 'Direct' ELSE 'Referral' END AS traffic_type,
    count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM last_month
GROUP BY 1

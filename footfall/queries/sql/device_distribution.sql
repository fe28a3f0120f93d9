SELECT device_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM last_month
GROUP BY device_type

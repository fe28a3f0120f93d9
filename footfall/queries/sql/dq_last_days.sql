SELECT day, count(*) AS events, count(DISTINCT user_id) AS users,
    count(DISTINCT session_id) AS sessions
FROM prepared
WHERE day >= DATE '2025-06-23'
GROUP BY day

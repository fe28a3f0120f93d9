SELECT day, count(DISTINCT user_id) AS users
FROM last_month
GROUP BY day
ORDER BY day

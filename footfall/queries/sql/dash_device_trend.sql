SELECT day, device_type, count(*) AS events
FROM last_month
WHERE day >= DATE '2025-06-16'
GROUP BY day, device_type

SELECT day, sessions, avg_duration_sec, median_duration_sec, bounce_rate
FROM session_mart
WHERE day >= DATE '2025-05-31'

SELECT CAST(date_trunc('week', day) AS DATE) AS week_start,
    CAST(sum(sessions) AS BIGINT) AS sessions,
    avg(avg_duration_sec) AS avg_duration_sec,
    avg(avg_events_per_session) AS avg_events_per_session,
    avg(bounce_rate) AS bounce_rate
FROM session_mart
GROUP BY week_start

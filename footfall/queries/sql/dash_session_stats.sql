SELECT day, count(*) AS sessions, avg(seconds) AS avg_duration,
    CAST(quantile_cont(seconds, 0.5) AS DOUBLE) AS median_duration,
    count(*) FILTER (events = 1) / count(*) AS bounce_rate
FROM (
    SELECT min(day) AS day, count(*) AS events,
        floor(epoch(max(event_time))) - floor(epoch(min(event_time))) AS seconds
    FROM last_month
    GROUP BY session_id
)
GROUP BY day

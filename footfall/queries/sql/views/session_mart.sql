SELECT day, count(*) AS sessions,
    avg(events) AS avg_events_per_session,
    CAST(list_sort(list(events))[count(*) // 2 + 1] AS DOUBLE) AS median_events_per_session,
    avg(duration_sec) AS avg_duration_sec,
    CAST(list_sort(list(duration_sec))[count(*) // 2 + 1] AS DOUBLE) AS median_duration_sec,
    count(*) FILTER (events = 1) / count(*) AS bounce_rate
FROM backfill_sessions
GROUP BY day

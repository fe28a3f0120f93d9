SELECT date_trunc('minute', event_time) + to_minutes(ahead) AS window_end,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT session_id) AS active_sessions,
    count(*) AS events
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS ahead FROM valid_messages)
GROUP BY 1

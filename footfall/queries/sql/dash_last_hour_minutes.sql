SELECT date_trunc('minute', event_time) AS minute,
    count(*) AS events,
    count(DISTINCT user_id) AS users,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'click') AS clicks
FROM prepared
WHERE event_time >= TIMESTAMP '2025-06-30 11:00:00'
GROUP BY 1

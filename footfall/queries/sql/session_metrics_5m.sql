SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, session_id, user_id,
    count(*) AS events_count,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(*) FILTER (event_type = 'login') AS logins,
    count(*) FILTER (event_type = 'signup') AS signups,
    count(*) FILTER (event_type = 'logout') AS logouts,
    count(DISTINCT page_path) AS uniq_pages
FROM prepared
GROUP BY ALL

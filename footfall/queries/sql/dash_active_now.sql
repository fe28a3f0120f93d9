SELECT count(DISTINCT user_id) AS active_users, count(DISTINCT session_id) AS active_sessions,
    count(*) AS events
FROM prepared
WHERE event_time >= TIMESTAMP '2025-06-30 11:55:00'

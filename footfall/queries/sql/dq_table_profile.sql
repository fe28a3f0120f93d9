SELECT 'raw_events' AS table_name, count(*) AS total_rows, count(DISTINCT user_id) AS unique_users,
    count(DISTINCT session_id) AS unique_sessions, min(event_time) AS min_time,
    max(event_time) AS max_time
FROM raw_rows
UNION ALL
SELECT 'prepared_events', count(*), count(DISTINCT user_id), count(DISTINCT session_id),
    min(event_time), max(event_time)
FROM prepared
UNION ALL
SELECT 'invalid_events', count(*), NULL, NULL, NULL, NULL FROM invalid_rows

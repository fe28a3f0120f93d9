WITH erased AS (
    SELECT dedup_key FROM raw_rows
    WHERE user_id IN ('1000', '2003', 'guest-2000', 'гость-2030', 'nobody')
),
stored AS (
    SELECT *, dedup_key NOT IN (SELECT * FROM erased) AS stays
    FROM (
        SELECT 'raw_events' AS table_name, event_time AS moment, user_id, dedup_key FROM raw_rows
        UNION ALL SELECT 'valid_events', event_time, user_id, dedup_key FROM valid_rows
        UNION ALL SELECT 'invalid_events', received_time, user_id, dedup_key FROM invalid_rows
        UNION ALL SELECT 'prepared_events', event_time, user_id, dedup_key FROM prepared
    )
)
SELECT table_name, strftime(moment, '%Y%m') AS stored_month,
    count(*) FILTER (NOT stays) AS rows_erased, count(*) FILTER (stays) AS rows_kept,
    count(DISTINCT user_id) FILTER (stays AND user_id <> '') AS users_kept
FROM stored
GROUP BY ALL

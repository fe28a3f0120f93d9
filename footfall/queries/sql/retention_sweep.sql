SELECT table_name, strftime(age_time, '%Y%m') AS stored_month,
    count(*) FILTER (age_time > TIMESTAMP '2025-05-31 12:00:00') AS rows_kept,
    count(*) - rows_kept AS rows_dropped,
    min(age_time) FILTER (age_time > TIMESTAMP '2025-05-31 12:00:00') AS oldest_kept
FROM (
    SELECT 'raw_events' AS table_name, event_time AS age_time FROM raw_rows
    UNION ALL
    SELECT 'invalid_events', received_time FROM invalid_rows
)
GROUP BY table_name, stored_month

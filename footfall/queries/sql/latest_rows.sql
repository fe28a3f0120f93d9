SELECT table_name,
    row_number() OVER (PARTITION BY table_name ORDER BY sort_time DESC, ingest_seq DESC)
        AS position,
    ingest_seq, sort_time, event_id, user_id, event_type, page_url, source
FROM (
    SELECT 'raw_events' AS table_name, received_time AS sort_time, * FROM raw_rows
    UNION ALL SELECT 'prepared_events', event_time, * FROM prepared
    UNION ALL SELECT 'invalid_events', received_time, * FROM invalid_rows
)
QUALIFY position <= 5

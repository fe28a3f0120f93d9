SELECT dedup_key, ingest_seq, event_time, page_url, strftime(event_time, '%Y%m') AS stored_month,
    CASE
        WHEN received_time <= TIMESTAMP '2025-06-16' THEN 'kept'
        WHEN dedup_key
            IN (SELECT dedup_key FROM valid_rows WHERE received_time <= TIMESTAMP '2025-06-16')
            THEN 'replaced'
        ELSE 'inserted'
    END AS outcome
FROM prepared

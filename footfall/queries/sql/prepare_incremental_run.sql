WITH watermark AS (
    SELECT make_timestamp(coalesce(min(epoch_us(last_ts)), 0)) AS last_ts
    FROM etl_state
    WHERE job_name = 'dedup_prepare_agg'
)
SELECT dedup_key, ingest_seq, event_time,
    time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    user_id, session_id, event_type, page_path,
    dedup_key IN (
        SELECT dedup_key FROM valid_rows WHERE received_time <= (SELECT last_ts FROM watermark)
    ) AS seen_before
FROM valid_rows
WHERE received_time > (SELECT last_ts FROM watermark)
    AND received_time <= TIMESTAMP '2025-06-30 11:59:50'
QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY dedup_key)

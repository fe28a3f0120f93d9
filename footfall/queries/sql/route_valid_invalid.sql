SELECT ingest_seq, event_id, source,
    CASE WHEN error_message = '' THEN 'valid' ELSE 'invalid' END AS route,
    CASE WHEN error_message = '' THEN '' ELSE 'VALIDATION_FAILED' END AS error_code,
    error_message,
    strftime(CASE WHEN error_message = '' THEN event_time ELSE received_time END, '%Y%m')
        AS stored_month
FROM raw_rows

SELECT count(*) AS row_count, max(event_time) AS max_event_time,
    max(received_time) AS max_received_time
FROM raw_rows
WHERE source = 'csv' AND received_time > TIMESTAMP '2025-06-30 11:30:00'

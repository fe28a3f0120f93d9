SELECT max(received_time) AS raw_last,
    CAST(epoch(TIMESTAMP '2025-06-30 12:00:00') - floor(epoch(raw_last)) AS BIGINT)
        AS raw_seconds_ago,
    (SELECT max(event_time) FROM prepared) AS prepared_last,
    (
        SELECT CAST(epoch(TIMESTAMP '2025-06-30 12:00:00') - floor(epoch(max(event_time)))
            AS BIGINT)
        FROM prepared
    ) AS prepared_seconds_ago,
    count(*) FILTER (received_time >= TIMESTAMP '2025-06-30 11:55:00') AS events_5min,
    round_even(events_5min / 3, 0) / 100 AS events_per_sec,
    count(*) FILTER (received_time >= DATE '2025-06-30' AND error_message <> '') AS invalid_today,
    count(*) FILTER (received_time >= DATE '2025-06-30') AS total_today,
    round_even(10000 * invalid_today / nullif(total_today, 0), 0) / 100 AS invalid_percent
FROM raw_rows

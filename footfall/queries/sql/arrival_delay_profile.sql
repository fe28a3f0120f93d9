SELECT source, arrival AS day, count(*) AS events,
    count(*) FILTER (delay < 0) AS early_events,
    count(*) FILTER (is_late) AS late_events,
    list_sort(list(delay))[count(*) * 50 // 100 + 1] AS p50_ms,
    list_sort(list(delay))[count(*) * 95 // 100 + 1] AS p95_ms,
    list_sort(list(delay))[count(*) * 99 // 100 + 1] AS p99_ms,
    max(delay) AS max_ms
FROM (
    SELECT source, CAST(received_time AS DATE) AS arrival, day < arrival AS is_late,
        epoch_ms(date_trunc('millisecond', received_time))
            - epoch_ms(date_trunc('millisecond', event_time))
            AS delay
    FROM prepared
)
GROUP BY source, arrival

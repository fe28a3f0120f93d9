WITH hours AS (
    SELECT hour_start, count(ingest_seq) AS events
    FROM generate_series(TIMESTAMP '2025-02-17', TIMESTAMP '2025-06-29 23:00:00', INTERVAL 1 HOUR)
        AS series (hour_start)
    LEFT JOIN prepared ON date_trunc('hour', event_time) = hour_start
    GROUP BY hour_start
)
SELECT *,
    CASE
        WHEN events >= 3 * baseline + 10 THEN 'spike'
        WHEN baseline >= 3 * events + 10 THEN 'drop'
        ELSE 'normal'
    END AS verdict
FROM (
    SELECT judged.hour_start, judged.events, list_sort(list(earlier.events))[15] AS baseline
    FROM hours AS judged
    JOIN hours AS earlier ON hour(earlier.hour_start) = hour(judged.hour_start)
        AND date_diff('day', earlier.hour_start, judged.hour_start) BETWEEN 1 AND 28
    WHERE judged.hour_start >= TIMESTAMP '2025-03-17'
    GROUP BY judged.hour_start, judged.events
)

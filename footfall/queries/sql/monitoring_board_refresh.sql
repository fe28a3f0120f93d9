WITH minutes AS (
    SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end
    FROM range(TIMESTAMP '2025-06-30 11:00:00', TIMESTAMP '2025-06-30 12:00:00', INTERVAL 1 MINUTE)
        AS starts(window_start)
),
served AS (SELECT *, date_trunc('minute', request_time) AS window_start FROM requests),
rates AS (
    SELECT window_start, panel, series, count(*) / 60 AS value
    FROM (
        SELECT window_start, 'total' AS panel, '' AS series FROM served
        UNION ALL SELECT window_start, 'path', http_path FROM served
        UNION ALL SELECT window_start, 'status', CAST(http_status AS VARCHAR) FROM served
        UNION ALL
        SELECT window_start, 'error', (http_status // 100) || 'xx'
        FROM served WHERE http_status BETWEEN 400 AND 599
    )
    GROUP BY ALL
),
buckets AS (
    SELECT window_start, lower_bound, upper_bound, count(*) AS n,
        count(*) FILTER (seconds <= upper_bound) AS reached,
        count(*) FILTER (seconds <= lower_bound AND lower_bound > 0) AS below
    FROM served CROSS JOIN latency_buckets
    WHERE seconds IS NOT NULL
    GROUP BY ALL
),
latencies AS (
    SELECT window_start, 'latency', 'p' || percent,
        CASE WHEN isinf(upper_bound) THEN 10
            ELSE lower_bound + (upper_bound - lower_bound)
                * (n * percent / 100 - below) / (reached - below)
        END
    FROM buckets CROSS JOIN (SELECT unnest([50, 95, 99]) AS percent)
    WHERE below * 100 < n * percent AND n * percent <= reached * 100
),
spans AS (
    SELECT api_host, epoch_us(request_time) // 1000 AS start_ms,
        start_ms + greatest(CAST(ceil(seconds * 1000) AS BIGINT), 1) AS end_ms
    FROM requests
    WHERE isfinite(seconds)
),
in_flight AS (
    SELECT make_timestamp(ms // 60000 * 60000000), 'in_flight', api_host, max(level)
    FROM (
        SELECT *, sum(step) OVER (PARTITION BY api_host ORDER BY ms) AS level
        FROM (
            SELECT api_host, start_ms AS ms, 1 AS step FROM spans
            UNION ALL SELECT api_host, end_ms, -1 FROM spans
            UNION ALL SELECT api_host, start_ms // 60000 * 60000, 0 FROM spans
        )
    )
    GROUP BY 1, 3
    HAVING max(step) = 1
),
servers AS (
    SELECT window_start, 'up', api_host, CAST(max(answered) >= window_start AS INTEGER)
    FROM (SELECT api_host, make_timestamp(epoch_us(scrape_time)) AS answered FROM counter_scrapes)
    JOIN minutes ON answered < window_end
    GROUP BY window_start, api_host
),
lags AS (
    SELECT window_start, kafka_partition, end_offset - position AS behind
    FROM (
        SELECT window_start, kafka_partition, max(kafka_offset) + 1 AS end_offset
        FROM kafka_messages JOIN minutes ON epoch_us(broker_time) < epoch_us(window_end)
        WHERE topic = 'shop-events-raw'
        GROUP BY ALL
    )
    JOIN (
        SELECT window_start, kafka_partition,
            arg_max(committed_offset, (commit_time, committed_offset)) AS position
        FROM offset_commits JOIN minutes ON epoch_us(commit_time) < epoch_us(window_end)
        WHERE consumer_group = 'raw_ingest' AND topic = 'shop-events-raw'
        GROUP BY ALL
    ) USING (window_start, kafka_partition)
)
SELECT * FROM (
    SELECT * FROM rates
    UNION ALL SELECT * FROM latencies
    UNION ALL SELECT * FROM in_flight
    UNION ALL SELECT * FROM servers
    UNION ALL SELECT window_start, 'lag', CAST(kafka_partition AS VARCHAR), behind FROM lags
    UNION ALL SELECT window_start, 'lag', 'total', sum(behind) FROM lags GROUP BY window_start
)
WHERE window_start IN (SELECT window_start FROM minutes)

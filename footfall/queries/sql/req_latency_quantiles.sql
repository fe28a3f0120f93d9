WITH buckets AS (
    SELECT date_trunc('hour', request_time) AS hour_start, lower_bound, upper_bound,
        count(*) AS n,
        count(*) FILTER (seconds <= upper_bound) AS reached,
        count(*) FILTER (seconds <= lower_bound AND lower_bound > 0) AS below
    FROM requests
    CROSS JOIN latency_buckets
    WHERE seconds IS NOT NULL
    GROUP BY ALL
),
estimates AS (
    SELECT hour_start, n, percent,
        CASE WHEN isinf(upper_bound) THEN 10
            ELSE lower_bound + (upper_bound - lower_bound)
                * (n * percent / 100 - below) / (reached - below)
        END AS estimate
    FROM buckets
    CROSS JOIN (SELECT unnest([50, 95, 99]) AS percent)
    WHERE below * 100 < n * percent AND n * percent <= reached * 100
)
SELECT hour_start, n AS requests,
    max(estimate) FILTER (percent = 50) AS p50,
    max(estimate) FILTER (percent = 95) AS p95,
    max(estimate) FILTER (percent = 99) AS p99
FROM estimates
GROUP BY hour_start, n

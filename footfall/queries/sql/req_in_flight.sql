WITH spans AS (
    SELECT api_host, epoch_us(request_time) // 1000 AS start_ms,
        start_ms + greatest(CAST(ceil(seconds * 1000) AS BIGINT), 1) AS end_ms
    FROM requests
    WHERE isfinite(seconds)
),
levels AS (
    SELECT *, sum(step) OVER (PARTITION BY api_host ORDER BY ms) AS in_flight
    FROM (
        SELECT api_host, start_ms AS ms, 1 AS step FROM spans
        UNION ALL
        SELECT api_host, end_ms, -1 FROM spans
        UNION ALL
        SELECT api_host, start_ms // 60000 * 60000, 0 FROM spans
    )
)
SELECT api_host, make_timestamp(ms // 60000 * 60000000) AS minute,
    count(*) FILTER (step = 1) AS started,
    CAST(max(in_flight) AS BIGINT) AS peak_in_flight
FROM levels
GROUP BY 1, 2
HAVING started > 0

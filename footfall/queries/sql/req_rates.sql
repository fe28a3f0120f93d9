SELECT time_bucket(INTERVAL 5 MINUTE, request_time) AS window_start, dimension, member,
    count(*) AS requests, count(*) / 300 AS per_second
FROM (
    SELECT request_time, 'total' AS dimension, '' AS member FROM requests
    UNION ALL SELECT request_time, 'path', http_path FROM requests
    UNION ALL SELECT request_time, 'status', CAST(http_status AS VARCHAR) FROM requests
    UNION ALL
    SELECT request_time, 'error', (http_status // 100) || 'xx'
    FROM requests WHERE http_status BETWEEN 400 AND 599
)
GROUP BY ALL

SELECT DISTINCT request_id, api_host,
    make_timestamp(epoch_us(request_time)) AS request_time,
    coalesce(http_method, '') AS http_method,
    coalesce(http_path, '') AS http_path,
    coalesce(http_status, 0) AS http_status,
    CASE WHEN NOT isnan(duration_s) THEN duration_s END AS seconds
FROM request_log

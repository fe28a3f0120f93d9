SELECT http_method, http_path, http_status, le,
    count(*) FILTER (seconds <= upper_bound) AS bucket_count,
    count(*) AS requests,
    coalesce(sum(seconds), 0) AS duration_sum
FROM requests
CROSS JOIN latency_buckets
GROUP BY ALL

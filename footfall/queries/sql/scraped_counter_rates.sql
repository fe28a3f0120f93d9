SELECT time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(scrape_time))) AS window_start,
    http_path, http_status,
    CAST(sum(if(requests_total < earlier, requests_total, requests_total - earlier))
        AS BIGINT) AS increase,
    count(*) FILTER (requests_total < earlier) AS resets,
    increase / 300 AS per_second
FROM (
    SELECT *, lag(requests_total) OVER (
        PARTITION BY api_host, http_method, http_path, http_status ORDER BY scrape_time
    ) AS earlier
    FROM (SELECT DISTINCT * FROM counter_scrapes WHERE requests_total IS NOT NULL)
)
WHERE earlier IS NOT NULL
GROUP BY 1, 2, 3

SELECT api_host, make_timestamp(micros // 3600000000 * 3600000000) AS hour_start,
    count(*) AS scrapes,
    CAST(sum(greatest(round(gap / 15) - 1, 0)) AS BIGINT) AS missed,
    max(gap) AS max_gap_sec,
    scrapes / (scrapes + missed) AS availability
FROM (
    SELECT *,
        (micros // 1000 - lag(micros // 1000) OVER (PARTITION BY api_host ORDER BY micros)) / 1000
            AS gap
    FROM (SELECT DISTINCT api_host, epoch_us(scrape_time) AS micros FROM counter_scrapes)
)
GROUP BY 1, 2

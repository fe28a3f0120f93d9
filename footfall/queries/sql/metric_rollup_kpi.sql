SELECT CAST(date_trunc('week', day) AS DATE) AS week_start,
    CAST(sum(COLUMNS('^(events|users|sessions|views|clicks|purchases)$')) AS BIGINT),
    avg(ctr) AS ctr,
    avg(conversion) AS conversion
FROM kpi_mart
GROUP BY week_start

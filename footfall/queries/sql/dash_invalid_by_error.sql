SELECT arrival AS day, 'VALIDATION_FAILED' AS error_code, error_message, count(*) AS row_count,
    CAST(sum(count(*)) OVER (PARTITION BY arrival) AS BIGINT) AS code_day_count,
    (SELECT count(*) FROM invalid_rows) AS code_total_count
FROM (SELECT *, CAST(received_time AS DATE) AS arrival FROM invalid_rows)
WHERE arrival >= DATE '2025-06-23'
GROUP BY arrival, error_message

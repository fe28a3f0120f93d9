SELECT row_number() OVER (ORDER BY count(*) DESC, error_message) AS position,
    'VALIDATION_FAILED' AS error_code, error_message, count(*) AS row_count
FROM invalid_rows
GROUP BY error_message
QUALIFY position <= 10

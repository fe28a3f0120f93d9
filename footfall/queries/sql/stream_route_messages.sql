SELECT topic, kafka_partition, error_message,
    CASE WHEN error_message = '' THEN 'valid' ELSE 'invalid' END AS route,
    count(*) AS row_count, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset
FROM message_rows
GROUP BY ALL

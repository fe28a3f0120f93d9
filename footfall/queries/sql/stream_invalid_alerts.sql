SELECT topic, date_trunc('hour', broker_time) AS hour_start,
    count(*) AS messages,
    count(*) FILTER (error_message <> '') AS invalid_messages,
    invalid_messages / messages AS invalid_share,
    messages >= 10 AND 4 * invalid_messages > messages AS alert
FROM distinct_messages
GROUP BY 1, 2

SELECT *,
    CASE WHEN user_id = '' THEN 'missing_user_id; ' ELSE '' END
        || CASE WHEN session_id = '' THEN 'missing_session_id; ' ELSE '' END
        || CASE WHEN page_url = '' THEN 'missing_page_url; ' ELSE '' END
        || CASE WHEN event_type IN ('click', 'view', 'purchase', 'signup', 'login', 'logout')
            THEN '' ELSE 'bad_event_type; ' END AS error_message,
    coalesce(
        CASE
            WHEN regexp_full_match(created_at, '\d{10}')
                THEN make_timestamp(TRY_CAST(created_at AS BIGINT) * 1000000)
            WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d[T ][\d:.]+')
                THEN date_trunc('millisecond', TRY_CAST(created_at AS TIMESTAMP))
            WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
                THEN make_timestamp(epoch_us(TRY_CAST(created_at AS TIMESTAMPTZ)) // 1000 * 1000)
        END,
        broker_time
    ) AS event_time
FROM (
    SELECT topic, kafka_partition, kafka_offset,
        make_timestamp(epoch_us(broker_time)) AS broker_time,
        CASE WHEN regexp_full_match(CAST(json_extract(body, '$.user_id') AS VARCHAR), '".*"|-?\d+')
            THEN json_extract_string(body, '$.user_id') ELSE '' END AS user_id,
        CASE WHEN json_type(body, '$.session_id') = 'VARCHAR'
            THEN json_extract_string(body, '$.session_id') ELSE '' END AS session_id,
        CASE WHEN json_type(body, '$.url') = 'VARCHAR'
            THEN json_extract_string(body, '$.url') ELSE '' END AS page_url,
        CASE WHEN json_type(body, '$.type') = 'VARCHAR'
            THEN json_extract_string(body, '$.type') ELSE '' END AS event_type,
        json_extract_string(body, '$.created_at') AS created_at
    FROM (
        SELECT *, CASE WHEN json_valid(raw_payload) THEN raw_payload ELSE 'null' END AS body
        FROM kafka_messages
    )
)

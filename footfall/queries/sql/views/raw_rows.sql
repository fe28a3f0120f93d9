SELECT *,
    CASE WHEN user_id = '' THEN 'missing_user_id; ' ELSE '' END
        || CASE WHEN session_id = '' THEN 'missing_session_id; ' ELSE '' END
        || CASE WHEN page_url = '' THEN 'missing_page_url; ' ELSE '' END
        || CASE WHEN event_type IN ('click', 'view', 'purchase', 'signup', 'login', 'logout')
            THEN '' ELSE 'bad_event_type; ' END AS error_message,
    CASE source
        WHEN 'kafka' THEN source_topic || ':' || source_partition || ':' || source_offset
        WHEN 'csv' THEN source_object || ':' || source_row_number
        ELSE event_id
    END AS dedup_key,
    split_part(page_url, '?', 1) AS page_path,
    CAST(event_time AS DATE) AS day
FROM (
    SELECT * REPLACE (
        make_timestamp(epoch_us(event_time)) AS event_time,
        make_timestamp(epoch_us(received_time)) AS received_time,
        coalesce(user_id, '') AS user_id,
        coalesce(session_id, '') AS session_id,
        coalesce(device_id, '') AS device_id,
        coalesce(event_type, '') AS event_type,
        coalesce(page_url, '') AS page_url,
        coalesce(referrer, '') AS referrer,
        coalesce(user_agent, '') AS user_agent,
        coalesce(ip, '') AS ip,
        coalesce(props_json, '') AS props_json
    )
    FROM raw_events
)

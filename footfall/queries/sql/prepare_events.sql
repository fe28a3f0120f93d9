SELECT dedup_key, ingest_seq, event_id, event_time, user_id, session_id, device_id, event_type,
    page_url, page_path, substr(page_url, length(page_path) + 2) AS page_query, referrer,
    props_event_title, props_element_id, props_x, props_y, source
FROM prepared_props

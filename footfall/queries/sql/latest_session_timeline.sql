SELECT row_number() OVER (ORDER BY event_time, ingest_seq) AS position,
    session_id, event_time, event_type, page_url, props_element_id
FROM prepared_props
WHERE session_id = (SELECT arg_max(session_id, place) FROM ordered_events)

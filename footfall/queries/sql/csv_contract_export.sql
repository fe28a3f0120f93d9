SELECT ingest_seq,
    array_to_string(
        [
            CASE WHEN regexp_matches(field, '[,"\r\n]')
                THEN '"' || replace(field, '"', '""') || '"' ELSE field END
            FOR field IN [
                event_id, event_type,
                strftime(event_time, '%Y-%m-%dT%H:%M:%SZ'),
                strftime(received_time, '%Y-%m-%dT%H:%M:%SZ'),
                session_id, user_id, ip, page_url, referrer, device_id, user_agent, '', '', '',
                props_json
            ]
        ],
        ','
    ) AS csv_record
FROM prepared

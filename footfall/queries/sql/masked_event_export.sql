SELECT ingest_seq, event_time, event_type,
    sha256('demo-salt:' || user_id) AS user_key,
    sha256('demo-salt:' || session_id) AS session_key,
    CASE WHEN regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
        THEN regexp_replace(ip, '[0-9]+$', '0') ELSE '' END AS ip_prefix,
    page_path
FROM prepared

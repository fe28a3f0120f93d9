SELECT ingest_seq, event_time, user_id, session_id, page_url, event_type AS original_type,
    normalized AS event_type, source
FROM (
    SELECT *,
        CASE
            WHEN lower(event_type) IN ('page_view', 'pageview', 'view_page') THEN 'view'
            WHEN lower(event_type) IN ('sign_up', 'register', 'registration') THEN 'signup'
            WHEN lower(event_type) = 'sign_in' THEN 'login'
            WHEN lower(event_type) = 'sign_out' THEN 'logout'
            ELSE lower(event_type)
        END AS normalized
    FROM invalid_rows
    WHERE error_message = 'bad_event_type; ' AND regexp_full_match(event_type, '[A-Za-z_]+')
)
WHERE normalized IN ('click', 'view', 'purchase', 'signup', 'login', 'logout')
    AND dedup_key NOT IN (SELECT dedup_key FROM valid_rows)
QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY dedup_key)

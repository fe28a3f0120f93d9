SELECT day, count(*) AS events,
    events - count(
        DISTINCT (event_time, user_id, session_id, event_type, page_url, referrer, props_json)
    ) AS resent_events,
    resent_events / events AS resent_share
FROM prepared
GROUP BY day

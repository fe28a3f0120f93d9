SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, session_id, user_id,
    count(*) AS events_count,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT (time_bucket(INTERVAL 2 MINUTE, received_time), page_path)) AS summed_pages,
    count(DISTINCT time_bucket(INTERVAL 2 MINUTE, received_time)) AS partials
FROM prepared
GROUP BY ALL

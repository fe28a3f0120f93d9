SELECT session_id,
    arg_min(user_id, place) AS user_id,
    arg_min(referrer, place) AS referrer,
    arg_min(page_path, place) AS entry_path,
    arg_max(page_path, place) AS exit_path,
    min(event_time) AS start_time,
    max(event_time) AS end_time,
    CAST(floor(epoch(end_time)) - floor(epoch(start_time)) AS BIGINT) AS duration_sec,
    count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT page_path) AS distinct_paths,
    count(DISTINCT user_id) AS users
FROM ordered_events
GROUP BY session_id

SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT session_id) AS session_ids
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM (
        SELECT *,
            event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                + INTERVAL 30 MINUTE
                AS after_gap
        FROM valid_messages
    )
)
GROUP BY user_id, visit

SELECT CAST(event_time AS DATE) AS day,
    count(*) FILTER (error_message = '') AS events,
    count(DISTINCT user_id) FILTER (error_message = '') AS users,
    count(DISTINCT session_id) FILTER (error_message = '') AS sessions,
    count(*) FILTER (error_message = '' AND event_type = 'view') AS views,
    count(*) FILTER (error_message = '' AND event_type = 'click') AS clicks,
    count(*) FILTER (error_message = '' AND event_type = 'purchase') AS purchases,
    coalesce(clicks / nullif(views, 0), 0) AS ctr,
    coalesce(purchases / nullif(views, 0), 0) AS conversion,
    count(*) - events AS invalid_events
FROM distinct_messages
GROUP BY 1
HAVING events > 0

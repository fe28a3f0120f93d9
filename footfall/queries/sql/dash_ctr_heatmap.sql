SELECT day, hour(event_time) AS hour,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'click') AS clicks,
    coalesce(clicks / nullif(views, 0), 0) AS ctr
FROM prepared
WHERE day >= DATE '2025-06-23'
GROUP BY 1, 2

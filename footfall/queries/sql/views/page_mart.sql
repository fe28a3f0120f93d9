SELECT day, page_path AS page_url,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(DISTINCT user_id) AS users,
    count(DISTINCT session_id) AS sessions,
    coalesce(clicks / nullif(views, 0), 0) AS ctr,
    avg(length(props_json)) AS avg_props_size
FROM backfill
GROUP BY day, page_path

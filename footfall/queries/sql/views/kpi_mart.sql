SELECT day, events, users, sessions, views, clicks, purchases,
    coalesce(clicks / nullif(views, 0), 0) AS ctr,
    coalesce(purchases / nullif(views, 0), 0) AS conversion,
    coalesce(quarantined, 0) AS invalid_events,
    coalesce(quarantined / (events + quarantined), 0) AS invalid_share,
    events / sessions AS avg_events_per_session
FROM (
    SELECT day,
        count(*) AS events,
        count(DISTINCT user_id) AS users,
        count(DISTINCT session_id) AS sessions,
        count(*) FILTER (event_type = 'view') AS views,
        count(*) FILTER (event_type = 'click') AS clicks,
        count(*) FILTER (event_type = 'purchase') AS purchases
    FROM backfill
    GROUP BY day
)
LEFT JOIN (SELECT day, count(*) AS quarantined FROM invalid_rows GROUP BY day) USING (day)

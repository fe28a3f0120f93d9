SELECT day, origin AS referrer,
    count(*) AS events,
    count(DISTINCT user_id) AS users,
    count(DISTINCT session_id) AS sessions,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'click') AS clicks,
    coalesce(clicks / nullif(views, 0), 0) AS ctr,
    count(*) / sum(count(*)) OVER (PARTITION BY day) AS traffic_share
FROM (SELECT *, coalesce(nullif(referrer, ''), '(direct)') AS origin FROM backfill)
GROUP BY day, origin

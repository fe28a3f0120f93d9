SELECT row_number() OVER (ORDER BY sum(events) DESC, referrer) AS position, referrer,
    CAST(sum(events) AS BIGINT) AS total_events,
    CAST(sum(users) AS BIGINT) AS unique_users,
    CAST(sum(views) AS BIGINT) AS views,
    CAST(sum(clicks) AS BIGINT) AS clicks,
    avg(traffic_share) AS avg_traffic_share
FROM referrer_mart
WHERE day >= DATE '2025-05-31'
GROUP BY referrer
QUALIFY position <= 10

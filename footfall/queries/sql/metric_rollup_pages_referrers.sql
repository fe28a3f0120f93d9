SELECT dimension, member, CAST(date_trunc('month', day) AS DATE) AS month_start,
    CAST(sum(COLUMNS('^(users|views|clicks|events|sessions)$')) AS BIGINT)
FROM (
    SELECT 'page' AS dimension, page_url AS member, day, users, views, clicks FROM page_mart
    UNION ALL BY NAME
    SELECT 'referrer' AS dimension, referrer AS member, day, users, events, sessions
    FROM referrer_mart
)
GROUP BY dimension, member, month_start

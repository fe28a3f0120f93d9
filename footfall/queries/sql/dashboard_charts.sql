WITH daily AS (
    SELECT 'chart_dau' AS chart, day, 'users' AS metric, CAST(users AS DOUBLE) AS value
    FROM kpi_mart
    UNION ALL
    SELECT 'chart_ctr', day, 'ctr', ctr FROM kpi_mart
    UNION ALL
    SELECT 'chart_conversion', day, 'conversion', conversion FROM kpi_mart
    UNION ALL
    SELECT 'chart_session_duration', day, 'avg_duration_sec', avg_duration_sec FROM session_mart
    UNION ALL
    SELECT 'chart_new_vs_returning', day, 'new_users', new_users FROM user_mart
    UNION ALL
    SELECT 'chart_new_vs_returning', day, 'returning_users', returning_users FROM user_mart
),
top_pages AS (
    SELECT page_url, sum(views) AS views, sum(clicks) AS clicks
    FROM page_mart
    WHERE day BETWEEN DATE '2025-05-31' AND DATE '2025-06-29'
    GROUP BY page_url
    ORDER BY sum(views) DESC, page_url
    LIMIT 10
),
top_referrers AS (
    SELECT referrer, sum(events) AS events
    FROM referrer_mart
    WHERE day BETWEEN DATE '2025-05-31' AND DATE '2025-06-29'
    GROUP BY referrer
    ORDER BY sum(events) DESC, referrer
    LIMIT 10
)
SELECT chart, CAST(day AS VARCHAR) AS member, metric, value
FROM daily
WHERE day BETWEEN DATE '2025-05-31' AND DATE '2025-06-29'
UNION ALL
SELECT 'chart_top_pages', page_url, 'views', views FROM top_pages
UNION ALL
SELECT 'chart_top_pages', page_url, 'clicks', clicks FROM top_pages
UNION ALL
SELECT 'chart_referrers', referrer, 'events', events FROM top_referrers
UNION ALL
SELECT 'chart_bounce_rate', '', 'bounce_rate', avg(bounce_rate)
FROM session_mart
WHERE day BETWEEN DATE '2025-06-23' AND DATE '2025-06-29'

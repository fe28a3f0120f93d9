SELECT mart, count(day) AS row_count, min(day) AS first_day, max(day) AS last_day,
    CAST(coalesce(sum(amount), 0) AS BIGINT) AS total
FROM (
    SELECT unnest(['kpi_daily', 'pages_daily', 'session_quality_daily', 'referrer_daily',
        'user_cohorts_daily'])
        AS mart
)
LEFT JOIN (
    SELECT 'kpi_daily' AS mart, day, events AS amount FROM kpi_mart
    UNION ALL SELECT 'pages_daily', day, views FROM page_mart
    UNION ALL SELECT 'session_quality_daily', day, sessions FROM session_mart
    UNION ALL SELECT 'referrer_daily', day, users FROM referrer_mart
    UNION ALL SELECT 'user_cohorts_daily', day, new_users FROM user_mart
) USING (mart)
GROUP BY mart

WITH users AS (
    SELECT left(sha256('demo-test:' || user_id), 1) BETWEEN '0' AND '7' AS in_control,
        count(*) AS events, count(DISTINCT session_id) AS sessions,
        count(*) FILTER (event_type = 'view') AS views,
        count(*) FILTER (event_type = 'click') AS clicks,
        count(*) FILTER (event_type = 'purchase') AS purchases
    FROM prepared
    GROUP BY user_id
),
pairs AS (
    SELECT *, coalesce(sum(y) OVER arm / nullif(sum(x) OVER arm, 0), 0) AS ratio
    FROM (
        SELECT 'ctr' AS metric, in_control, clicks AS y, views AS x FROM users
        UNION ALL SELECT 'conversion', in_control, purchases, views FROM users
        UNION ALL SELECT 'events_per_session', in_control, events, sessions FROM users
        UNION ALL SELECT 'buyer_share', in_control, least(purchases, 1), 1 FROM users
    )
    WINDOW arm AS (PARTITION BY metric, in_control)
),
arms AS (
    SELECT metric, in_control, ratio, count(*) AS n,
        n / nullif(n - 1, 0) * sum((y - ratio * x) ** 2) / nullif(sum(x), 0) ** 2 AS variance
    FROM pairs
    GROUP BY metric, in_control, ratio
)
SELECT metric, coalesce(c.n, 0) AS control_users, coalesce(t.n, 0) AS treatment_users,
    coalesce(c.ratio, 0) AS control_value, coalesce(t.ratio, 0) AS treatment_value,
    treatment_value - control_value AS difference, sqrt(c.variance + t.variance) AS std_error,
    coalesce(abs(difference) > 1.96 * std_error, false) AS significant
FROM (SELECT unnest(['ctr', 'conversion', 'events_per_session', 'buyer_share']) AS metric)
LEFT JOIN (SELECT * FROM arms WHERE in_control) AS c USING (metric)
LEFT JOIN (SELECT * FROM arms WHERE NOT in_control) AS t USING (metric)

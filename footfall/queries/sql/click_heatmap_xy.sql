SELECT CAST(props_x AS BIGINT) - (props_x % 50 + 50) % 50 AS x_bucket,
    CAST(props_y AS BIGINT) - (props_y % 50 + 50) % 50 AS y_bucket,
    count(*) AS clicks
FROM prepared_props
WHERE day >= DATE '2025-06-23' AND event_type = 'click'
GROUP BY 1, 2

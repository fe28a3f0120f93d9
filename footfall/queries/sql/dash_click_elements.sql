SELECT row_number() OVER (ORDER BY count(*) DESC, props_element_id) AS position,
    props_element_id AS element_id, count(*) AS clicks, count(DISTINCT user_id) AS unique_users,
    avg(props_x) AS avg_x, avg(props_y) AS avg_y
FROM prepared_props
WHERE day >= DATE '2025-06-23' AND event_type = 'click' AND props_element_id <> ''
GROUP BY props_element_id
QUALIFY position <= 20

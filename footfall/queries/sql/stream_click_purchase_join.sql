SELECT purchase.topic, purchase.kafka_partition, purchase.kafka_offset, purchase.session_id,
    purchase.event_time AS purchase_time,
    count(click.event_time) AS clicks,
    min(click.event_time) AS first_click_time,
    max(click.event_time) AS last_click_time
FROM (SELECT * FROM valid_messages WHERE event_type = 'purchase') AS purchase
LEFT JOIN (SELECT * FROM valid_messages WHERE event_type = 'click') AS click
    ON click.session_id = purchase.session_id
    AND click.event_time BETWEEN purchase.event_time - INTERVAL 30 MINUTE AND purchase.event_time
GROUP BY ALL

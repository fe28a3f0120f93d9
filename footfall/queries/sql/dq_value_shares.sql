SELECT dimension, member, count(*) AS cnt,
    round_even(10000 * cnt / (SELECT count(*) FROM prepared), 0) / 100 AS percent
FROM (
    SELECT 'event_type' AS dimension, event_type AS member FROM prepared
    UNION ALL
    SELECT 'device_id', device_id FROM prepared
)
GROUP BY dimension, member

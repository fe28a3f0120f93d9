WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, device_id
    FROM prepared
    WHERE source <> 'csv' AND device_id NOT IN ('', 'unknown')
),
reach (user_id, relative_id) AS (
    SELECT DISTINCT user_id, user_id FROM prepared
    UNION
    SELECT reach.user_id, other.user_id
    FROM reach
    JOIN links AS own ON own.user_id = reach.relative_id
    JOIN links AS other ON other.device_id = own.device_id
)
SELECT reach.user_id, min(relative_id) AS group_id, count(DISTINCT relative_id) AS group_users,
    count(DISTINCT device_id) AS group_devices
FROM reach
LEFT JOIN links ON links.user_id = reach.relative_id
GROUP BY reach.user_id

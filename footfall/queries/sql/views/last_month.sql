SELECT *,
    CASE
        WHEN user_agent LIKE '%Mobile%' THEN 'Mobile'
        WHEN user_agent LIKE '%Tablet%' THEN 'Tablet'
        WHEN user_agent LIKE '%Android%' THEN 'Mobile'
        WHEN user_agent LIKE '%iPad%' THEN 'Tablet'
        ELSE 'Desktop'
    END AS device_type
FROM prepared
WHERE day >= DATE '2025-05-31'

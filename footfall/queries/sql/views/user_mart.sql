SELECT day,
    count(*) FILTER (day = first_day) AS new_users,
    count(*) FILTER (day > first_day) AS returning_users,
    new_users / count(*) AS new_share,
    count(*) FILTER (events >= 5) AS heavy_users,
    count(*) FILTER (events BETWEEN 2 AND 4) AS medium_users,
    count(*) FILTER (events = 1) AS light_users
FROM (SELECT user_id, day, count(*) AS events FROM backfill GROUP BY user_id, day)
JOIN (SELECT user_id, min(day) AS first_day FROM prepared GROUP BY user_id) USING (user_id)
GROUP BY day

SELECT shown.day,
    count(DISTINCT user_id) FILTER (active.day = shown.day) AS dau,
    count(DISTINCT user_id) FILTER (active.day >= shown.day - 6) AS wau,
    count(DISTINCT user_id) AS mau
FROM (SELECT DISTINCT day FROM last_month) AS shown
JOIN (SELECT DISTINCT user_id, day FROM prepared) AS active
    ON active.day BETWEEN shown.day - 29 AND shown.day
GROUP BY shown.day

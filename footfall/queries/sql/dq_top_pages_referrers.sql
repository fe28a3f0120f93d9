SELECT dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, member) AS position,
    member, count(*) AS events, count(DISTINCT user_id) AS users
FROM (
    SELECT 'page_url' AS dimension, page_url AS member, user_id FROM prepared
    UNION ALL
    SELECT 'referrer', referrer, user_id FROM prepared WHERE referrer <> ''
)
GROUP BY dimension, member
QUALIFY position <= 10

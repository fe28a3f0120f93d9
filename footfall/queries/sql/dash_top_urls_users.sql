SELECT row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, page_url) AS position, page_url,
    count(DISTINCT user_id) AS unique_users,
    count(*) AS total_events,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'click') AS clicks
FROM last_month
GROUP BY page_url
QUALIFY position <= 10

SELECT row_number() OVER (ORDER BY sum(views) DESC, page_url) AS position, page_url,
    CAST(sum(views) AS BIGINT) AS total_views,
    CAST(sum(clicks) AS BIGINT) AS total_clicks,
    CAST(sum(users) AS BIGINT) AS unique_users,
    coalesce(total_clicks / nullif(total_views, 0), 0) AS ctr
FROM page_mart
WHERE day >= DATE '2025-05-31'
GROUP BY page_url
QUALIFY position <= 20

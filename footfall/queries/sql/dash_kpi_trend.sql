SELECT day, users AS dau, events, views, clicks, purchases, ctr AS click_to_view_ratio,
    conversion AS conversion_rate, invalid_events, invalid_share
FROM kpi_mart
WHERE day >= DATE '2025-05-31'

SELECT from_path, page_path AS to_path, count(*) AS moves, count(DISTINCT session_id) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS share,
    avg(gap_micros) / 1e6 AS avg_gap_sec
FROM (
    SELECT session_id, page_path, lag(page_path) OVER views AS from_path,
        epoch_us(event_time) - epoch_us(lag(event_time) OVER views) AS gap_micros
    FROM ordered_events
    WHERE event_type = 'view'
    WINDOW views AS (PARTITION BY session_id ORDER BY place)
)
WHERE from_path IS NOT NULL
GROUP BY from_path, page_path

SELECT day, count(*) AS sessions,
    count(*) FILTER (steps LIKE '%view%') AS viewed,
    count(*) FILTER (steps LIKE '%view%click%') AS clicked,
    count(*) FILTER (regexp_matches(steps, 'view.*click.*purchase')) AS purchased,
    coalesce(purchased / nullif(viewed, 0), 0) AS completion
FROM (
    SELECT min(day) AS day, string_agg(event_type, ' ' ORDER BY place) AS steps
    FROM ordered_events
    GROUP BY session_id
)
GROUP BY day

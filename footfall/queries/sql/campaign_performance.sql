SELECT
    CASE
        WHEN written = '' THEN '(none)'
        WHEN contains(regexp_replace(written, '%[0-9A-Fa-f]{2}', '', 'g'), '%') THEN written
        ELSE coalesce(try(url_decode(replace(written, '+', ' '))), written)
    END AS campaign,
    count(*) AS sessions,
    count(DISTINCT user_id) AS users,
    count(*) FILTER (events = 1) AS bounces,
    count(*) FILTER (bought) AS buying_sessions,
    buying_sessions / sessions AS conversion
FROM (
    SELECT arg_min(user_id, place) AS user_id, count(*) AS events,
        bool_or(event_type = 'purchase') AS bought,
        regexp_extract(
            '&' || arg_min(substr(page_url, length(page_path) + 2), place),
            '&utm_campaign=([^&]*)', 1
        ) AS written
    FROM ordered_events
    GROUP BY session_id
)
GROUP BY 1

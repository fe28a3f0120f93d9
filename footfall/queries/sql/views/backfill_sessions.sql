SELECT min(day) AS day, count(*) AS events,
    date_diff('second', date_trunc('second', min(event_time)), date_trunc('second',
        max(event_time)))
        AS duration_sec
FROM backfill
GROUP BY session_id

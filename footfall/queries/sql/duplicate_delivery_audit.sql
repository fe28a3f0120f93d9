SELECT source, day, count(*) AS deliveries,
    count(*) FILTER (copies > 1) AS repeated_deliveries,
    CAST(sum(copies) - count(*) AS BIGINT) AS extra_rows,
    count(*) FILTER (variants > 1) AS conflicting_deliveries,
    max(copies) AS max_copies
FROM (
    SELECT arg_min(source, ingest_seq) AS source,
        CAST(arg_min(received_time, ingest_seq) AS DATE) AS day,
        count(*) AS copies,
        count(DISTINCT (event_time, user_id, session_id, event_type, page_url, referrer))
            AS variants
    FROM valid_rows
    GROUP BY dedup_key
)
GROUP BY source, day

WITH earlier AS (
    SELECT day, list_sort(list(ingest_seq)) AS members
    FROM (
        SELECT * FROM valid_rows
        WHERE received_time <= TIMESTAMP '2025-06-16'
        QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY dedup_key)
    )
    GROUP BY day
),
later AS (SELECT day, list_sort(list(ingest_seq)) AS members FROM prepared GROUP BY day)
SELECT day,
    coalesce(len(earlier.members), 0) AS events_before,
    coalesce(events, 0) AS events_after,
    coalesce(users, 0) AS users,
    coalesce(sessions, 0) AS sessions,
    coalesce(views, 0) AS views,
    coalesce(clicks, 0) AS clicks,
    coalesce(purchases, 0) AS purchases
FROM earlier
FULL JOIN later USING (day)
LEFT JOIN kpi_mart USING (day)
WHERE day BETWEEN DATE '2025-03-03' AND DATE '2025-06-15'
    AND earlier.members IS DISTINCT FROM later.members

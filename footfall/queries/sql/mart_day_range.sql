SELECT full_days_only,
    CASE WHEN first_day IS NOT NULL THEN greatest(first_day, end_day - 119) END AS start_day,
    end_day,
    coalesce(start_day <= end_day, false) AS has_work,
    (SELECT count(*) FROM prepared WHERE day BETWEEN end_day - 119 AND end_day) AS events
FROM (
    SELECT *, (SELECT min(day) FROM prepared) AS first_day
    FROM (VALUES (false, DATE '2025-06-30'), (true, DATE '2025-06-29'))
        AS choice (full_days_only, end_day)
)

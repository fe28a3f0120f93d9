WITH cohorts AS (
    SELECT user_id, CAST(date_trunc('week', min(day)) AS DATE) AS cohort_week,
        count(*) OVER (PARTITION BY date_trunc('week', min(day))) AS cohort_size
    FROM prepared
    GROUP BY user_id
)
SELECT cohort_week, (day - cohort_week) // 7 AS weeks_later,
    count(DISTINCT user_id) AS active_users,
    cohort_size, active_users / cohort_size AS retention
FROM prepared
JOIN cohorts USING (user_id)
GROUP BY cohort_week, weeks_later, cohort_size

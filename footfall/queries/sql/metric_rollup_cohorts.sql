SELECT CAST(date_trunc('week', day) AS DATE) AS week_start,
    CAST(sum(COLUMNS('^(new|returning|heavy|light)_users$')) AS BIGINT)
FROM user_mart
GROUP BY week_start

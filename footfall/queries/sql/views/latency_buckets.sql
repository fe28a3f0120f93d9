SELECT le, CAST(le AS DOUBLE) AS upper_bound,
    lag(CAST(le AS DOUBLE), 1, 0) OVER (ORDER BY CAST(le AS DOUBLE)) AS lower_bound
FROM (
    SELECT unnest(['0.005', '0.01', '0.025', '0.05', '0.1', '0.25', '0.5', '1', '2.5', '5',
        '10', '+Inf'])
        AS le
)

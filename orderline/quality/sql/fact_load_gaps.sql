WITH empty_days AS (
    SELECT dt, dt - row_number() OVER (ORDER BY dt)::INTEGER AS gap,
           dt IN (SELECT dt FROM staged_lines WHERE ends_with(file_name, '.parquet')) AS is_staged
    FROM ($dq_partitions)
    WHERE n_rows = 0
)
SELECT min(dt) AS first_dt, max(dt) AS last_dt, count(*)::INTEGER AS n_days,
       (count(*) FILTER (is_staged))::INTEGER AS n_days_staged
FROM empty_days
GROUP BY gap

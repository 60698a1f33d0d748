SELECT $fact_columns FROM fact_order_line
UNION ALL
SELECT $fact_columns
FROM staged_lines JOIN ($versions_seen) USING (dt, staged_at)
WHERE ends_with(file_name, '.parquet')

-- The rows of each staged day's newest finished version.
SELECT $fact_columns, staged_at
FROM staged_lines
WHERE ends_with(file_name, '.parquet')
QUALIFY staged_at = max(staged_at) OVER (PARTITION BY dt)

WITH corrections AS (
    SELECT * FROM staged_lines
    WHERE order_id IS NOT NULL AND ends_with(file_name, '.parquet')
    QUALIFY staged_at = max(staged_at) OVER (PARTITION BY order_id)
)
SELECT $fact_columns FROM corrections
UNION ALL
SELECT $fact_columns FROM fact_order_line ANTI JOIN corrections USING (order_id)

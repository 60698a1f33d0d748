WITH lines AS (
    SELECT dt, '-infinity'::TIMESTAMP AS staged_at, sales FROM fact_order_line
    UNION ALL
    SELECT dt, staged_at, sales FROM staged_lines WHERE ends_with(file_name, '.parquet')
), states AS (
    SELECT dt, staged_at, staged_at > TIMESTAMP '2015-08-15' AS is_undone, count(*) AS n_rows,
           round(sum((CASE WHEN isfinite(sales) THEN sales END)::DECIMAL(38, 9)), 2)::DOUBLE AS total
    FROM lines GROUP BY dt, staged_at
)
SELECT dt,
       CASE WHEN NOT bool_or(is_undone) THEN 'untouched'
            WHEN bool_and(is_undone) THEN 'removed' ELSE 'restored' END AS outcome,
       count(*) FILTER (is_undone) AS n_undone,
       last(n_rows ORDER BY staged_at) AS rows_before,
       coalesce(last(n_rows ORDER BY staged_at) FILTER (NOT is_undone), 0) AS rows_after,
       last(total ORDER BY staged_at) AS sales_before,
       last(total ORDER BY staged_at) FILTER (NOT is_undone) AS sales_after
FROM states
GROUP BY dt

SELECT dt, staged_at,
       count(DISTINCT file_name) AS n_files,
       count(*) AS n_rows,
       round(sum((CASE WHEN isfinite(sales) THEN sales END)::DECIMAL(38, 9)), 2)::DOUBLE
           AS total_sales,
       CASE WHEN NOT bool_or(ends_with(file_name, '.parquet')) THEN 'unfinished'
            WHEN (dt, staged_at) IN (SELECT (dt, staged_at) FROM ($current_versions)) THEN 'current'
            ELSE 'superseded' END AS status
FROM staged_lines
GROUP BY dt, staged_at, ends_with(file_name, '.parquet')

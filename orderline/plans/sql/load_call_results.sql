WITH counted AS (
    SELECT *,
           (SELECT count(*) FROM staged_lines AS staged
            WHERE staged.dt = seen.dt AND staged.staged_at = seen.staged_at
              AND ends_with(file_name, '.parquet')) AS rows_loaded,
           (SELECT count(*) FROM fact_order_line AS fact WHERE fact.dt = seen.dt) AS rows_at_start
    FROM ($versions_seen) AS seen
)
SELECT call_id, run_ds,
       CASE WHEN dt IS NULL THEN 'Rejected: invalid run date' ELSE 'OK: loaded ' || run_ds END
           AS message,
       rows_loaded,
       CASE WHEN dt IS NOT NULL THEN coalesce(
           last_value(nullif(rows_loaded, 0) IGNORE NULLS)
               OVER (PARTITION BY dt ORDER BY called_at, call_id),
           rows_at_start
       ) END AS rows_in_day
FROM counted

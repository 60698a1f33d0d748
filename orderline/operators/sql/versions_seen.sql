-- Each loader call with its day and the version of that day which it finds.
SELECT *, (SELECT max(staged_at) FROM staged_lines
           WHERE staged_lines.dt = calls.dt AND staged_at <= called_at
             AND ends_with(file_name, '.parquet')) AS staged_at
FROM (SELECT *, [$iso_date FOR text IN [run_ds]][1] AS dt FROM load_calls) AS calls

SELECT dt,
       count(*) AS n_files,
       count(*) FILTER (is_data) AS n_data_files,
       count(*) FILTER (size_bytes = 0) AS n_empty_files,
       coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS data_bytes,
       coalesce(sum(len(records)) FILTER (is_data), 0)::BIGINT AS n_records,
       max(modified_at) AS last_modified
FROM (SELECT *, ends_with(file_name, '.parquet') AS is_data FROM stage_files)
GROUP BY dt

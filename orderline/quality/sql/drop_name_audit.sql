SELECT drop_id,
       CASE WHEN bucket <> 'landing' THEN 'other_bucket'
            WHEN folder IS NULL THEN 'bad_name'
            WHEN dt IS NULL THEN 'bad_folder_date'
            WHEN object_key[-12:-5] <> replace(right(folder, 10), '-', '') THEN 'name_date_mismatch'
            ELSE 'ok' END AS verdict,
       feed, dt,
       octet_length(body) AS size_bytes
FROM ($named_drops)

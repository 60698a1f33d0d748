-- The records of the stage's data files as text columns, bound by each file's column names.
SELECT file_id, dt, record_no, coalesce(len(record), 0) = coalesce(len(names), 0) AS fits,
       record[list_position(names, 'order_id')] AS order_id,
       record[list_position(names, 'order_date_key')] AS order_date_key,
       record[list_position(names, 'ship_date_key')] AS ship_date_key,
       record[list_position(names, 'customer_id')] AS customer_id,
       record[list_position(names, 'product_id')] AS product_id,
       record[list_position(names, 'ship_mode')] AS ship_mode,
       record[list_position(names, 'city')] AS city,
       record[list_position(names, 'state')] AS state,
       record[list_position(names, 'postal_code')] AS postal_code,
       record[list_position(names, 'sales')] AS sales
FROM (
    SELECT file_id, dt, [lower(name) FOR name IN column_names] AS names,
           unnest(records) AS record, generate_subscripts(records, 1)::INTEGER AS record_no
    FROM stage_files
    WHERE ends_with(file_name, '.parquet')
)

WITH bound AS ($stage_records), keys AS (
    SELECT file_id, record_no, dt,
           unnest(['order_date_key', 'ship_date_key']) AS column_name,
           unnest([order_date_key, ship_date_key]) AS key
    FROM bound
    WHERE fits
)
SELECT file_id, record_no, '*' AS column_name, dt, NULL::VARCHAR AS raw_value
FROM bound WHERE NOT fits
UNION ALL
SELECT file_id, record_no, column_name, dt, key
FROM keys
WHERE key IS NOT NULL AND (NOT regexp_full_match(key, '[+-]?[0-9]+') OR try_cast(key AS INTEGER) IS NULL)
UNION ALL
SELECT file_id, record_no, 'sales', dt, sales
FROM bound
WHERE fits AND sales IS NOT NULL
  AND (contains(sales, ' ') OR [$parse_amount FOR text IN [sales]][1] IS NULL)

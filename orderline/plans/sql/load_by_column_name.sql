SELECT order_id,
       try_cast(order_date_key AS INTEGER) AS order_date_key,
       try_cast(ship_date_key AS INTEGER) AS ship_date_key,
       customer_id, product_id, ship_mode, city, state, postal_code,
       try_cast(sales AS DOUBLE) AS sales,
       dt
FROM ($stage_records)
WHERE dt NOT IN (SELECT dt FROM ($stage_load_errors))

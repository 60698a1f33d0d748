SELECT dt,
       nullif(order_id, '') AS order_id,
       order_day::VARCHAR AS order_date,
       ship_day::VARCHAR AS ship_date,
       nullif(ship_mode, '') AS ship_mode,
       nullif(customer_id, '') AS customer_id,
       nullif(customer_name, '') AS customer_name,
       nullif(segment, '') AS segment,
       nullif(city, '') AS city,
       nullif(state, '') AS state,
       nullif(postal_code, '') AS postal_code,
       nullif(sales_region, '') AS sales_region,
       nullif(product_id, '') AS product_id,
       nullif(category, '') AS category,
       nullif(product_name, '') AS product_name,
       nullif(sales, '') AS sales
FROM ($master_rows)
WHERE dt IS NOT NULL

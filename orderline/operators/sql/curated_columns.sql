-- Select list: the fact columns of a line whose values have been read.
nullif(order_id, '') AS order_id,
strftime(order_day, '%Y%m%d')::INTEGER AS order_date_key,
strftime(ship_day, '%Y%m%d')::INTEGER AS ship_date_key,
nullif(customer_id, '') AS customer_id,
nullif(product_id, '') AS product_id,
nullif(ship_mode, '') AS ship_mode,
nullif(city, '') AS city,
nullif(state, '') AS state,
nullif(postal_code, '') AS postal_code,
number AS sales,
dt

-- Select list: the eleven fact columns.
order_id, order_date_key, ship_date_key, customer_id, product_id, ship_mode, city, state,
postal_code, sales, dt

-- The records of valid uploads as text columns, bound by each file's header.
SELECT drop_id, feed, dt,
       nullif(fields[list_position(header, 'order id')], '') AS order_id,
       nullif(fields[list_position(header, 'order date')], '') AS order_date,
       nullif(fields[list_position(header, 'ship date')], '') AS ship_date,
       nullif(fields[list_position(header, 'ship mode')], '') AS ship_mode,
       nullif(fields[list_position(header, 'customer id')], '') AS customer_id,
       nullif(fields[list_position(header, 'product id')], '') AS product_id,
       nullif(fields[list_position(header, 'city')], '') AS city,
       nullif(fields[list_position(header, 'state')], '') AS state,
       nullif(fields[list_position(header, 'postal code')], '') AS postal_code,
       nullif(fields[list_position(header, 'sales')], '') AS sales
FROM (SELECT drop_id, feed, dt, header, unnest(records[2:]) AS fields FROM ($drop_verdicts) WHERE ok)

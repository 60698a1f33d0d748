SELECT DISTINCT order_id, product_id
FROM fact_order_line
WHERE order_id IS NOT NULL AND product_id IS NOT NULL

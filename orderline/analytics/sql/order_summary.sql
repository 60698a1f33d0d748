SELECT order_id,
       min(dt) AS first_dt,
       CASE WHEN count(DISTINCT lines.customer_id) = 1 THEN max(lines.customer_id) END AS customer_id,
       count(*) AS n_lines,
       count(DISTINCT product_id) AS n_products,
       round(sum(amount), 2)::DOUBLE AS total_sales,
       count(DISTINCT lines.customer_id) > 1 OR count(DISTINCT order_date_key) > 1 AS has_conflict,
       count(*) - count(ship_date_key) AS n_unshipped
FROM ($fact_rows) AS lines
WHERE order_id IS NOT NULL
GROUP BY order_id

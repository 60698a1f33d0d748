SELECT customer_id, order_id, order_dt,
       row_number() OVER history AS order_no,
       (order_dt - lag(order_dt) OVER history)::INTEGER AS days_since_previous,
       round(exact, 2)::DOUBLE AS order_sales,
       round(sum(exact) OVER history, 2)::DOUBLE AS running_sales
FROM (
    SELECT customer_id, order_id, min(dt) AS order_dt, coalesce(sum(amount), 0) AS exact
    FROM ($fact_rows)
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND dt IS NOT NULL
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY customer_id ORDER BY order_dt, order_id)

WITH customers AS (
    SELECT customer_id,
           (max(max(dt)) OVER () - max(dt))::INTEGER AS recency_days,
           count(DISTINCT order_id) AS n_orders,
           round(coalesce(sum(amount), 0), 2)::DOUBLE AS total_sales
    FROM ($fact_rows)
    WHERE customer_id IS NOT NULL AND dt IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM customers

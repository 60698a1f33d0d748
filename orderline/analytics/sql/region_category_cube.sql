WITH lines AS (
    SELECT nullif(sales_region, '') AS sales_region, nullif(segment, '') AS segment,
           nullif(category, '') AS category, nullif(order_id, '') AS order_id, amount
    FROM ($master_rows)
)
SELECT grouping(sales_region, segment, category)::INTEGER AS rolled_up,
       sales_region, segment, category,
       count(*) AS n_lines,
       count(DISTINCT order_id) AS n_orders,
       round(sum(amount), 2)::DOUBLE AS total_sales
FROM lines
GROUP BY CUBE (sales_region, segment, category)
HAVING count(*) > 0

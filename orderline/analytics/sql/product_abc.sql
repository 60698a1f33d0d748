WITH ranked AS (
    SELECT *, row_number() OVER best AS sales_rank, sum(total) OVER best AS up_to,
           sum(total) OVER () AS everything
    FROM (
        SELECT product_id, round(sum(amount), 2) AS total
        FROM ($fact_rows)
        WHERE product_id IS NOT NULL
        GROUP BY product_id
        HAVING total > 0
    )
    WINDOW best AS (ORDER BY total DESC, product_id)
)
SELECT product_id, total::DOUBLE AS total_sales, sales_rank,
       up_to::DOUBLE / everything::DOUBLE AS cum_share,
       CASE WHEN up_to - total < 0.80 * everything THEN 'A'
            WHEN up_to - total < 0.95 * everything THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked

SELECT ym,
       row_number() OVER (PARTITION BY ym ORDER BY total_sales DESC NULLS LAST, customer_id)::INTEGER
           AS sales_rank,
       customer_id, total_sales
FROM (
    SELECT ym, customer_id, round(sum(amount), 2)::DOUBLE AS total_sales
    FROM ($fact_rows)
    WHERE customer_id IS NOT NULL AND dt IS NOT NULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 10

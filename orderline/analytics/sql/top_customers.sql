SELECT customer_id, round(sum(amount), 2)::DOUBLE AS total_sales
FROM ($fact_rows)
GROUP BY ALL
ORDER BY total_sales DESC NULLS LAST, customer_id NULLS LAST
LIMIT 10

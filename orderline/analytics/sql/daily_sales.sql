SELECT dt, round(sum(amount), 2)::DOUBLE AS total_sales
FROM ($fact_rows)
GROUP BY ALL
ORDER BY dt NULLS LAST

WITH months AS (
    SELECT state, ym, round(sum(amount), 2)::DOUBLE AS total_sales
    FROM ($fact_rows)
    WHERE dt IS NOT NULL
    GROUP BY ALL
)
SELECT now.state, now.ym, now.total_sales,
       CASE WHEN now.total_sales IS NOT NULL THEN (
           SELECT 1 + count(*) FROM months AS other
           WHERE other.ym = now.ym AND other.total_sales > now.total_sales
       )::INTEGER END AS sales_rank,
       past.total_sales AS prev_year_sales,
       100 * (now.total_sales - past.total_sales) / nullif(past.total_sales, 0) AS yoy_pct
FROM months AS now
LEFT JOIN months AS past
       ON past.state IS NOT DISTINCT FROM now.state
      AND (past.ym || '-01')::DATE + INTERVAL 1 YEAR = (now.ym || '-01')::DATE

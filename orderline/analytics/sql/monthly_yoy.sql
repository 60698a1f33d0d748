WITH months AS (SELECT * FROM ($monthly_sales) WHERE ym IS NOT NULL)
SELECT now.ym, now.total_sales, past.total_sales AS prev_year_sales,
       100 * (now.total_sales - past.total_sales) / nullif(past.total_sales, 0) AS yoy_pct
FROM months AS now
LEFT JOIN months AS past ON (past.ym || '-01')::DATE + INTERVAL 1 YEAR = (now.ym || '-01')::DATE

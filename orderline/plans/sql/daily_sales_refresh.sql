SELECT dt,
       count(*) AS n_rows,
       round(sum((CASE WHEN isfinite(sales) THEN sales END)::DECIMAL(38, 9)), 2)::DOUBLE
           AS total_sales,
       coalesce(dt IN (SELECT dt FROM ($current_versions)), false) AS refreshed
FROM ($load_replace)
GROUP BY dt

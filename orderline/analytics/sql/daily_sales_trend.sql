WITH calendar AS (
    SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM fact_order_line
), days AS (
    SELECT dt, coalesce(sum(amount), 0) AS exact, round(exact, 2)::DOUBLE AS total_sales
    FROM calendar LEFT JOIN ($fact_rows) USING (dt)
    GROUP BY dt
)
SELECT dt, total_sales,
       CASE WHEN row_number() OVER (ORDER BY dt) >= 7
            THEN avg(total_sales) OVER (ORDER BY dt ROWS 6 PRECEDING) END AS avg_7d,
       CASE WHEN row_number() OVER (ORDER BY dt) >= 28
            THEN avg(total_sales) OVER (ORDER BY dt ROWS 27 PRECEDING) END AS avg_28d,
       round(sum(exact) OVER (PARTITION BY year(dt) ORDER BY dt), 2)::DOUBLE AS ytd_sales
FROM days

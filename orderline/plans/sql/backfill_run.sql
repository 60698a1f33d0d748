WITH loaded AS (
    SELECT dt, count(*) AS n, round(sum(amount), 2)::DOUBLE AS total_sales
    FROM ($master_rows)
    GROUP BY dt
), calendar AS (
    SELECT unnest(generate_series(DATE '2015-01-02', max(dt), INTERVAL 1 DAY))::DATE AS dt FROM loaded
)
SELECT dt,
       CASE WHEN n IS NULL THEN 'skipped' ELSE 'loaded' END AS status,
       coalesce(n, 0) AS n_rows,
       'Validated ' || n || ' rows' AS marker,
       total_sales
FROM calendar LEFT JOIN loaded USING (dt)

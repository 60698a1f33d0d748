WITH grouped AS (
    SELECT ship_mode, strftime(order_day, '%Y-%m') AS ym,
           count(*) FILTER (lag >= 0) AS n_shipped,
           count(*) FILTER (lag < 0) AS n_negative,
           count(*) FILTER (lag IS NULL) AS n_unknown,
           avg(lag) FILTER (lag >= 0) AS mean_days,
           list(lag::INTEGER ORDER BY lag) FILTER (lag >= 0) AS lags
    FROM (SELECT ship_mode, order_day, ship_day - order_day AS lag FROM ($fact_rows))
    WHERE order_day IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (lags),
       lags[(50 * n_shipped + 99) // 100] AS p50_days,
       lags[(95 * n_shipped + 99) // 100] AS p95_days
FROM grouped

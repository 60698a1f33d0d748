WITH calendar AS (
    SELECT unnest(generate_series(DATE '2015-01-02', max(dt), INTERVAL 1 DAY))::DATE AS dt
    FROM fact_order_line
)
SELECT calendar.dt, count(fact.dt) AS n_rows, (n_rows > 0)::INTEGER AS ok
FROM calendar LEFT JOIN fact_order_line AS fact ON fact.dt = calendar.dt
GROUP BY calendar.dt

WITH calendar AS (
    SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM fact_order_line
), days AS (
    SELECT calendar.dt, count(fact.dt) AS n_rows
    FROM calendar LEFT JOIN fact_order_line AS fact ON fact.dt = calendar.dt
    GROUP BY calendar.dt
)
SELECT days.dt, days.n_rows,
       CASE WHEN count(earlier.dt) = 7 THEN median(earlier.n_rows)::BIGINT END AS usual_rows,
       CASE WHEN usual_rows IS NULL THEN 'no_history'
            WHEN days.n_rows < 0.5 * usual_rows THEN 'low'
            WHEN days.n_rows > 1.5 * usual_rows THEN 'high'
            ELSE 'normal' END AS flag
FROM days LEFT JOIN days AS earlier ON days.dt - earlier.dt IN (7, 14, 21, 28, 35, 42, 49)
GROUP BY days.dt, days.n_rows

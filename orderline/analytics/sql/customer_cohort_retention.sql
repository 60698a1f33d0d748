WITH lines AS (
    SELECT customer_id, dt, amount,
           date_trunc('month', min(dt) OVER (PARTITION BY customer_id)) AS cohort
    FROM ($fact_rows)
    WHERE customer_id IS NOT NULL AND dt IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort_ym,
       date_diff('month', cohort, dt)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS n_active,
       cohort_size,
       n_active / cohort_size AS retention,
       round(sum(amount), 2)::DOUBLE AS total_sales
FROM lines JOIN sizes USING (cohort)
GROUP BY cohort_ym, months_since, cohort_size

WITH days AS (
    SELECT customer_id, dt, state, city
    FROM fact_order_line
    WHERE customer_id IS NOT NULL AND dt IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL
    GROUP BY customer_id, dt, state, city
    QUALIFY row_number() OVER (PARTITION BY customer_id, dt ORDER BY count(*) DESC, state, city) = 1
), moves AS (
    SELECT * FROM days
    QUALIFY [state, city] IS DISTINCT FROM lag([state, city]) OVER (PARTITION BY customer_id ORDER BY dt)
)
SELECT customer_id, (row_number() OVER history)::INTEGER AS version_no, state, city,
       dt AS valid_from, lead(dt) OVER history AS valid_to
FROM moves
WINDOW history AS (PARTITION BY customer_id ORDER BY dt)

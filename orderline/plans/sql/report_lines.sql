-- The lines of the four sales reports over the rows named `loaded`.
WITH labelled AS (
    SELECT 'daily' AS report, dt::VARCHAR AS label, amount FROM loaded
    UNION ALL SELECT 'monthly', strftime(dt, '%Y-%m'), amount FROM loaded
    UNION ALL SELECT 'top_states', state, amount FROM loaded
    UNION ALL SELECT 'top_customers', customer_id, amount FROM loaded
), totals AS (
    SELECT report, label, round(sum(amount), 2)::DOUBLE AS total_sales FROM labelled GROUP BY ALL
)
SELECT report,
       row_number() OVER (
           PARTITION BY report
           ORDER BY CASE WHEN report LIKE 'top%' THEN total_sales END DESC NULLS LAST, label NULLS LAST
       )::INTEGER AS line_no,
       label, total_sales
FROM totals
QUALIFY report NOT LIKE 'top%' OR line_no <= 10

WITH staged AS ($current_versions)
SELECT $fact_columns FROM staged
UNION ALL
SELECT $fact_columns FROM fact_order_line ANTI JOIN staged USING (dt)

SELECT $fact_columns
FROM fact_order_line LEFT JOIN ($double_load_audit) USING (dt)
QUALIFY row_number() OVER (PARTITION BY $fact_columns) % coalesce(load_count, 1) = 0

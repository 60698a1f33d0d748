SELECT row_number() OVER (
           PARTITION BY dt
           ORDER BY order_id NULLS FIRST, order_date_key NULLS FIRST, ship_date_key NULLS FIRST,
                    customer_id NULLS FIRST, product_id NULLS FIRST, ship_mode NULLS FIRST,
                    city NULLS FIRST, state NULLS FIRST, postal_code NULLS FIRST, sales NULLS FIRST
       )::INTEGER AS row_no,
       $fact_columns
FROM ($current_versions)
QUALIFY row_no <= 5

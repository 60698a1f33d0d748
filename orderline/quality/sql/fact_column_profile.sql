WITH lines AS ($fact_rows), cells AS (
    SELECT ym, column_name, value, trim(value, ' ') <> '' AS usable
    FROM lines UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (order_id, customer_id, product_id, ship_mode, city, state, postal_code)
    )
    UNION ALL SELECT ym, 'order_date_key', order_date_key::VARCHAR, order_day IS NOT NULL FROM lines
    UNION ALL SELECT ym, 'ship_date_key', ship_date_key::VARCHAR, ship_day IS NOT NULL FROM lines
    UNION ALL SELECT ym, 'sales', if(sales = 0, '0', sales::VARCHAR), isfinite(sales) FROM lines
)
SELECT ym, column_name,
       count(*) AS n_rows,
       count(*) - count(value) AS n_null,
       count(value) FILTER (NOT usable) AS n_invalid,
       count(DISTINCT value) FILTER (usable) AS n_distinct
FROM cells
GROUP BY ALL

WITH keys AS (
    SELECT dt, column_name, key
    FROM fact_order_line
    UNPIVOT INCLUDE NULLS (key FOR column_name IN (order_date_key, ship_date_key))
), read AS (
    SELECT *, $key_date AS day, try_cast('20' || key AS INTEGER) AS with_century FROM keys
)
SELECT strftime(dt, '%Y-%m') AS ym, column_name,
       CASE WHEN day IS NOT NULL THEN 'kept'
            WHEN [$key_date FOR key IN [with_century]][1] IS NOT NULL THEN 'century_added'
            WHEN column_name = 'order_date_key' AND dt IS NOT NULL THEN 'from_load_day'
            WHEN read.key IS NULL THEN 'missing'
            ELSE 'invalid' END AS outcome,
       count(*) AS n_rows
FROM read
GROUP BY ALL

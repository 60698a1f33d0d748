SELECT * REPLACE (
    coalesce(
        [key FOR key IN [order_date_key, try_cast('20' || order_date_key AS INTEGER),
                         try_cast(strftime(dt, '%Y%m%d') AS INTEGER)] IF $key_date IS NOT NULL][1],
        order_date_key
    ) AS order_date_key,
    coalesce(
        [key FOR key IN [ship_date_key, try_cast('20' || ship_date_key AS INTEGER)]
         IF $key_date IS NOT NULL][1],
        ship_date_key
    ) AS ship_date_key
)
FROM (SELECT $fact_columns FROM fact_order_line)

SELECT CASE WHEN coalesce(order_date, '') = '' THEN 'missing_order_date'
            WHEN dt IS NULL THEN 'bad_order_date'
            ELSE 'before_start' END AS reason,
       * EXCLUDE (order_day, ship_day, number, amount, dt)
FROM ($master_rows)
WHERE dt IS NULL OR dt < DATE '2015-01-02'

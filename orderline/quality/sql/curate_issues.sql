WITH lines AS ($raw_rows)
SELECT folder_dt, order_id, product_id,
       'folder_dt' AS column_name, folder_dt AS raw_value, 'bad_folder' AS reason
FROM lines WHERE dt IS NULL
UNION ALL
SELECT folder_dt, order_id, product_id, 'order_date', order_date,
       CASE WHEN order_day <> dt THEN 'other_day' WHEN order_date <> '' THEN 'bad_date'
            ELSE 'missing' END
FROM lines WHERE order_day IS NULL OR order_day <> dt
UNION ALL
SELECT folder_dt, order_id, product_id, 'ship_date', ship_date,
       CASE WHEN ship_date <> '' THEN 'bad_date' ELSE 'missing' END
FROM lines WHERE ship_day IS NULL
UNION ALL
SELECT folder_dt, order_id, product_id, 'sales', sales,
       CASE WHEN sales <> '' THEN 'bad_number' ELSE 'missing' END
FROM lines WHERE number IS NULL

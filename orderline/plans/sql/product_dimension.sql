SELECT product_id,
       first(product_name ORDER BY dt DESC, product_name) FILTER (product_name <> '') AS product_name,
       first(category ORDER BY dt DESC, category) FILTER (category <> '') AS category,
       min(dt) AS first_sold,
       max(dt) AS last_sold,
       count(*) AS n_lines
FROM ($master_rows)
WHERE product_id <> '' AND dt IS NOT NULL
GROUP BY product_id

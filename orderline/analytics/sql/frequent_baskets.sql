WITH RECURSIVE members AS ($basket_members), holders AS (
    SELECT product_id, list(order_id) AS orders, (SELECT count(DISTINCT order_id) FROM members) AS n
    FROM members
    GROUP BY product_id
), frequent AS (
    SELECT * FROM holders WHERE len(orders) >= greatest(5, n / 2000)
), sets AS (
    SELECT [product_id] AS products, orders, n FROM frequent
    UNION ALL
    SELECT list_append(products, product_id), list(order_id), n
    FROM (SELECT products, unnest(orders) AS order_id, n FROM sets) JOIN members USING (order_id)
    WHERE product_id > products[-1]
    GROUP BY products, product_id, n
    HAVING count(*) >= greatest(5, n / 2000)
)
SELECT products, len(products)::INTEGER AS n_products, len(orders) AS n_orders,
       len(orders) / n AS support
FROM sets
WHERE len(products) > 1

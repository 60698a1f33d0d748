WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM ($basket_members)
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both,
           a.n AS n_a, b.n AS n_b
    FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
    HAVING n_both >= 5
)
SELECT *, n_both / n_a AS confidence,
       n_both * (SELECT count(DISTINCT order_id) FROM members) / (n_a * n_b) AS lift
FROM pairs

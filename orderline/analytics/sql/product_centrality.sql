WITH RECURSIVE members AS ($basket_members), edges AS (
    SELECT a.product_id AS source, b.product_id AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY source, target
), nodes AS (
    SELECT source AS product_id, count(*) AS n_neighbours, count(*) OVER () AS n
    FROM edges
    GROUP BY source
), scores AS (
    SELECT 0 AS step, product_id, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, target, n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN edges ON source = product_id
    WHERE step < 20
    GROUP BY step, target, n
)
SELECT product_id, n_neighbours, score FROM nodes JOIN scores USING (product_id) WHERE step = 20

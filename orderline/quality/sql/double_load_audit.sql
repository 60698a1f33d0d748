WITH bags AS (
    SELECT *, count(*) AS n FROM fact_order_line WHERE dt IS NOT NULL GROUP BY ALL
), days AS (
    SELECT dt, sum(n)::BIGINT AS n_rows, count(*) AS n_distinct,
           list_reduce(list(n), lambda a, b: gcd(a, b)) AS load_count
    FROM bags
    GROUP BY dt
)
SELECT *, n_rows - n_rows // load_count AS surplus_rows FROM days

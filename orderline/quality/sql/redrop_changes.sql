WITH chain AS (
    SELECT drop_id, len(records) - 1 AS n_now,
           lag(drop_id) OVER earlier AS previous_drop_id,
           lag(len(records) - 1) OVER earlier AS n_before
    FROM ($drop_verdicts)
    WHERE ok
    WINDOW earlier AS (PARTITION BY folder ORDER BY dropped_at, drop_id)
), bags AS (
    SELECT drop_id,
           [order_id, order_date, ship_date, ship_mode, customer_id, product_id, city, state,
            postal_code, sales] AS line,
           count(*) AS n
    FROM ($drop_lines)
    GROUP BY ALL
), compared AS (
    SELECT *, (SELECT coalesce(sum(least(newer.n, older.n)), 0)::BIGINT
               FROM bags AS newer JOIN bags AS older ON newer.line IS NOT DISTINCT FROM older.line
               WHERE newer.drop_id = chain.drop_id AND older.drop_id = previous_drop_id) AS n_kept
    FROM chain
    WHERE previous_drop_id IS NOT NULL
)
SELECT drop_id, previous_drop_id, n_kept, n_now - n_kept AS n_added, n_before - n_kept AS n_removed
FROM compared

WITH lines AS (
    SELECT order_day, coalesce(ship_day, DATE 'infinity') AS closed, amount
    FROM ($fact_rows)
    WHERE order_day IS NOT NULL AND (ship_date_key IS NULL OR ship_day >= order_day)
), calendar AS (
    SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS as_of
    FROM lines
)
SELECT as_of, count(order_day) AS n_open, round(coalesce(sum(amount), 0), 2)::DOUBLE AS open_sales
FROM calendar LEFT JOIN lines ON order_day <= as_of AND closed > as_of
GROUP BY as_of

-- The fact rows with their exact finite amount, month, and the days that their keys name.
SELECT *,
       (CASE WHEN isfinite(sales) THEN sales END)::DECIMAL(38, 9) AS amount,
       strftime(dt, '%Y-%m') AS ym,
       [$key_date FOR key IN [order_date_key]][1] AS order_day,
       [$key_date FOR key IN [ship_date_key]][1] AS ship_day
FROM fact_order_line

-- The master rows with their dates and amount read.
SELECT *,
       [$us_date FOR text IN [order_date]][1] AS order_day,
       [$us_date FOR text IN [ship_date]][1] AS ship_day,
       [$parse_amount FOR text IN [sales]][1] AS number,
       number::DECIMAL(38, 9) AS amount,
       order_day AS dt
FROM master_lines

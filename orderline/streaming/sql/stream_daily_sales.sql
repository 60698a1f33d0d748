SELECT order_day AS order_dt,
       count(*) AS n_rows,
       count(*) FILTER (arrived_at > order_day + INTERVAL '1 day 30 minutes') AS n_late,
       round(sum(number::DECIMAL(38, 9)), 2)::DOUBLE AS total_sales
FROM ($raw_rows)
GROUP BY order_day

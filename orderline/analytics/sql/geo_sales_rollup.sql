SELECT CASE grouping(state, city, postal_code)
            WHEN 0 THEN 'postal_code' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'total'
       END AS geo_level,
       state, city, postal_code,
       count(*) AS n_lines,
       count(DISTINCT customer_id) AS n_customers,
       round(sum(amount), 2)::DOUBLE AS total_sales
FROM ($fact_rows)
GROUP BY ROLLUP (state, city, postal_code)
HAVING count(*) > 0

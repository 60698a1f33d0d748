SELECT ym,
       count(*) FILTER (amount < 0) AS n_refunds,
       round(coalesce(sum(amount) FILTER (amount > 0), 0), 2)::DOUBLE AS gross_sales,
       round(coalesce(sum(-amount) FILTER (amount < 0), 0), 2)::DOUBLE AS refunded,
       refunded / nullif(gross_sales, 0) AS refund_rate
FROM ($fact_rows)
GROUP BY ym

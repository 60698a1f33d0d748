SELECT group_id, group_size, round(sum(amount), 2)::DOUBLE AS total_sales
FROM ($master_rows) JOIN ($customer_identity_groups) USING (customer_id)
GROUP BY ALL
ORDER BY total_sales DESC NULLS LAST, group_id
LIMIT 10

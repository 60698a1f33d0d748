WITH uploaded AS (
    SELECT $curated_columns
    FROM (SELECT *, $line_values FROM ($drop_lines))
    WHERE dt IS NOT NULL AND drop_id IN (
        SELECT last(drop_id ORDER BY dropped_at, drop_id) FROM ($named_drops)
        WHERE drop_id IN (SELECT drop_id FROM ($validate_notified_drops) WHERE ok)
        GROUP BY folder
    )
), loaded AS (
    SELECT *, (CASE WHEN isfinite(sales) THEN sales END)::DECIMAL(38, 9) AS amount
    FROM (FROM uploaded UNION ALL BY NAME FROM fact_order_line)
)
FROM ($report_lines)

SELECT feed, $curated_columns
FROM (SELECT *, $line_values FROM ($drop_lines))
WHERE dt IS NOT NULL AND drop_id IN (
    SELECT last(drop_id ORDER BY dropped_at, drop_id) FROM ($drop_verdicts) WHERE ok GROUP BY folder
)

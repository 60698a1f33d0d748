SELECT $curated_columns
FROM (SELECT *, $line_values FROM ($drop_lines))
WHERE dt IS NOT NULL AND drop_id IN (SELECT drop_id FROM ($folder_verdicts))

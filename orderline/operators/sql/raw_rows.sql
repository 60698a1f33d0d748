-- The raw lines with their folder day, dates and amount read.
SELECT *, [$iso_date FOR text IN [folder_dt]][1] AS dt, $line_values
FROM raw_day_lines

-- The watched uploads with their records, header and verdict.
WITH decoded AS (
    SELECT * EXCLUDE (body), regexp_replace(try(decode(body)), '\A\x{FEFF}', '') AS text,
           ',' AS separator
    FROM ($named_drops)
    WHERE bucket = 'landing' AND folder IS NOT NULL
), parsed AS (
    SELECT *, $csv_records AS records FROM decoded
), headed AS (
    SELECT *, [lower(trim(name)) FOR name IN records[1]] AS header FROM parsed
), checked AS (
    SELECT *, [name FOR name IN ['customer id', 'order date', 'order id', 'product id', 'sales']
               IF NOT list_contains(header, name)] AS missing
    FROM headed
)
SELECT *,
       CASE WHEN text IS NULL THEN 'Decode error: expected UTF-8 CSV'
            WHEN len(records) < 2 THEN 'No data rows found'
            WHEN len(missing) > 0
                THEN 'Missing columns: [''' || array_to_string(missing, ''', ''') || ''']'
            ELSE 'Validated ' || (len(records) - 1) || ' rows' END AS message,
       message LIKE 'Validated%' AS ok
FROM checked

SELECT postal_code,
       CASE WHEN regexp_full_match(code, '[0-9]{1,5}(\.0)?') THEN lpad(replace(code, '.0', ''), 5, '0')
            WHEN regexp_full_match(code, '[0-9]{5}-[0-9]{4}') THEN code END AS repaired,
       CASE WHEN coalesce(code, '') = '' THEN 'missing'
            WHEN repaired IS NULL THEN 'invalid'
            WHEN repaired = postal_code THEN 'kept'
            ELSE 'repaired' END AS status,
       n_rows
FROM (
    SELECT postal_code, trim(postal_code, ' ') AS code, count(*) AS n_rows
    FROM fact_order_line
    GROUP BY ALL
)

SELECT *
FROM (
    SELECT drop_id,
           generate_subscripts(records[2:], 1)::INTEGER AS record_no,
           len(unnest(records[2:]))::INTEGER AS n_fields,
           len(header)::INTEGER AS n_expected
    FROM ($drop_verdicts)
    WHERE ok
)
WHERE n_fields <> n_expected

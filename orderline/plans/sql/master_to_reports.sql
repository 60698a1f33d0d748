WITH loaded AS (
    SELECT dt, nullif(state, '') AS state, nullif(customer_id, '') AS customer_id, amount
    FROM ($master_rows) WHERE dt >= DATE '2015-01-02'
)
FROM ($report_lines)

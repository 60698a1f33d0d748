WITH layouts AS (
    SELECT feed, array_to_string(header, '|') AS layout, count(*) AS n_drops,
           min(dropped_at) AS first_seen, max(dropped_at) AS last_seen
    FROM ($drop_verdicts)
    WHERE len(records) > 0
    GROUP BY ALL
), named AS (
    SELECT *, string_split(layout, '|') AS names,
           ['customer id', 'order date', 'order id', 'product id', 'sales'] AS needed,
           ['city', 'postal code', 'ship date', 'ship mode', 'state'] AS welcome
    FROM layouts
)
SELECT feed, layout, n_drops, first_seen, last_seen,
       coalesce(array_to_string([n FOR n IN needed IF NOT list_contains(names, n)], '|'), '')
           AS missing_required,
       coalesce(array_to_string([n FOR n IN welcome IF NOT list_contains(names, n)], '|'), '')
           AS missing_optional,
       coalesce(array_to_string(list_sort(list_distinct(
           [n FOR n IN names IF NOT list_contains(needed || welcome, n)]
       )), '|'), '') AS extra_columns
FROM named

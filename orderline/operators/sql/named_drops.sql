-- The uploads with the parts of their key, which are null unless it is well formed.
SELECT *,
       nullif(regexp_extract(
           object_key, '\A([^/]+/dt=[0-9]{4}-[0-9]{2}-[0-9]{2})/orders_[0-9]{8}\.csv\z', 1
       ), '') AS folder,
       string_split(folder, '/')[1] AS feed,
       [$iso_date FOR text IN [right(folder, 10)]][1] AS dt
FROM raw_drops

WITH RECURSIVE aliases AS (
    SELECT DISTINCT customer_id,
           nullif(lower(trim(customer_name, ' ')), '') AS name,
           nullif(trim(postal_code, ' '), '') AS code
    FROM master_lines
    WHERE customer_id <> ''
), links AS (
    SELECT DISTINCT one.customer_id AS here, other.customer_id AS there
    FROM aliases AS one JOIN aliases AS other USING (name, code)
), reach AS (
    SELECT DISTINCT customer_id, customer_id AS here FROM aliases
    UNION
    SELECT customer_id, there FROM reach JOIN links USING (here)
)
SELECT customer_id, min(here) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id

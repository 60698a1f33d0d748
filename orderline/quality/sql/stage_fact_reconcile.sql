WITH staged AS (
    SELECT $fact_columns FROM ($current_versions)
), loaded AS (
    SELECT $fact_columns FROM fact_order_line
), only_staged AS (
    FROM staged EXCEPT ALL FROM loaded
), only_loaded AS (
    FROM loaded EXCEPT ALL FROM staged
), days AS (
    SELECT dt, count(*) AS n_stage,
           (SELECT count(*) FROM loaded WHERE loaded.dt = staged.dt) AS n_fact,
           (SELECT count(*) FROM only_staged WHERE only_staged.dt = staged.dt) AS n_only_stage,
           (SELECT count(*) FROM only_loaded WHERE only_loaded.dt = staged.dt) AS n_only_fact
    FROM staged
    GROUP BY dt
)
SELECT *, CASE WHEN n_fact = 0 THEN 'not_loaded'
               WHEN n_only_stage = 0 AND n_only_fact = 0 THEN 'equal'
               ELSE 'differs' END AS status
FROM days

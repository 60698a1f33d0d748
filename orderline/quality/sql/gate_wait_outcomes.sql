WITH judged AS (
    SELECT feed, dt, drop_id, ok, dropped_at FROM ($drop_verdicts) WHERE dt IS NOT NULL
), calendar AS (
    SELECT feed, unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt
    FROM judged
    GROUP BY feed
)
SELECT feed, dt,
       count(drop_id) AS n_drops,
       min(dropped_at) FILTER (ok) AS first_ok_at,
       CASE WHEN n_drops = 0 THEN 'missing'
            WHEN first_ok_at IS NULL THEN 'failed'
            WHEN first_ok_at > dt + INTERVAL '1 day 30 minutes' THEN 'late'
            ELSE 'on_time' END AS outcome
FROM calendar LEFT JOIN judged USING (feed, dt)
GROUP BY feed, dt

-- Each upload folder's latest verdict, with figures on all its drops.
SELECT folder, dt, drop_id, ok, message,
       count(*) OVER (PARTITION BY folder) AS n_drops,
       bool_or(ok) OVER (PARTITION BY folder) AS ever_ok
FROM ($drop_verdicts)
QUALIFY row_number() OVER (PARTITION BY folder ORDER BY dropped_at DESC, drop_id DESC) = 1

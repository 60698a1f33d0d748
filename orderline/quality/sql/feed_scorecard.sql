SELECT feed, strftime(dt, '%Y-%m') AS ym,
       count(*) FILTER (outcome = 'on_time') AS n_on_time,
       count(*) FILTER (outcome = 'late') AS n_late,
       count(*) FILTER (outcome = 'failed') AS n_failed,
       count(*) FILTER (outcome = 'missing') AS n_missing,
       n_on_time / count(*) AS on_time_share,
       max(date_sub('second', dt + INTERVAL '1 day 30 minutes', first_ok_at))
           FILTER (outcome = 'late') AS worst_delay_seconds
FROM ($gate_wait_outcomes)
GROUP BY feed, ym

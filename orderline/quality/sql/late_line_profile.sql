SELECT strftime(dt, '%Y-%m') AS ym,
       greatest(ceil(
           date_diff('microsecond', dt + INTERVAL '1 day 30 minutes', arrived_at) / 86400e6
       ), 0)::INTEGER AS runs_missed,
       count(*) AS n_lines,
       round(sum(number::DECIMAL(38, 9)), 2)::DOUBLE AS total_sales,
       sum(n_lines) OVER (PARTITION BY ym ORDER BY runs_missed)
           / sum(n_lines) OVER (PARTITION BY ym) AS share_arrived
FROM ($raw_rows)
WHERE dt IS NOT NULL
GROUP BY ym, runs_missed

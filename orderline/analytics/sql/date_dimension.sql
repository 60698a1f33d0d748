WITH lines AS ($fact_rows), calendar AS (
    SELECT unnest(generate_series(
        min(least(order_day, ship_day)), max(greatest(order_day, ship_day)), INTERVAL 1 DAY
    ))::DATE AS day
    FROM lines
)
SELECT strftime(day, '%Y%m%d')::INTEGER AS date_key,
       day AS calendar_date,
       year(day)::INTEGER AS year_no,
       quarter(day)::INTEGER AS quarter_no,
       month(day)::INTEGER AS month_no,
       week(day)::INTEGER AS iso_week,
       isodow(day)::INTEGER AS iso_weekday,
       (SELECT count(*) FROM lines WHERE order_day = day) AS n_ordered,
       (SELECT count(*) FROM lines WHERE ship_day = day) AS n_shipped
FROM calendar

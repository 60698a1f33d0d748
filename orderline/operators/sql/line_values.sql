-- Select list: the dates and the amount of a raw line.
[coalesce($us_date, $iso_date) FOR text IN [order_date]][1] AS order_day,
[coalesce($us_date, $iso_date) FOR text IN [ship_date]][1] AS ship_day,
[$parse_amount FOR text IN [sales]][1] AS number

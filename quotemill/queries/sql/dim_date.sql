SELECT d::DATE AS date_key, year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
    strftime(d, '%b') AS month_name, weekofyear(d)::INT AS week_of_year, day(d)::INT AS day_of_month,
    dayofweek(d)::INT AS day_of_week, strftime(d, '%a') AS day_name,
    isodow(d) <= 5 AS is_weekday, isodow(d) > 5 AS is_weekend
FROM range(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days(d)

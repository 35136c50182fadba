-- uses: cleaned_prices
WITH days AS (
    SELECT unnest(generate_series(
        min(warehouse_loaded_date), greatest(max(warehouse_loaded_date), DATE '2025-06-30'), INTERVAL 1 DAY
    ))::DATE AS load_date
    FROM cleaned_prices
), daily AS (
    SELECT load_date, count(ticker) AS row_count, count(DISTINCT ticker) AS ticker_count,
        max(max(price_date) FILTER (price_date <= load_date)) OVER (ORDER BY load_date) AS newest_date
    FROM days LEFT JOIN cleaned_prices ON warehouse_loaded_date = load_date
    GROUP BY load_date
)
SELECT load_date,
    CASE WHEN row_count = 0 THEN 'missed'
         WHEN newest_date IS DISTINCT FROM lag(newest_date) OVER (ORDER BY load_date) THEN 'fresh'
         ELSE 'stale' END AS status,
    row_count, ticker_count, newest_date, (load_date - newest_date)::INT AS age_days
FROM daily
WHERE row_count > 0 OR isodow(load_date) <= 5

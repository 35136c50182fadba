-- uses: usable_prices
SELECT ticker, min(price_date) AS run_start, max(price_date) AS run_end, close_price,
    count(*) AS day_count, count(*) FILTER (volume IS NULL OR volume = 0) AS idle_days
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY price_date)
        - row_number() OVER (PARTITION BY ticker, close_price ORDER BY price_date) AS island
    FROM usable_prices
)
GROUP BY ticker, close_price, island
HAVING day_count >= 5

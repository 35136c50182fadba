-- uses: usable_prices
SELECT ticker, price_date, max(adj_close_price) OVER whole AS year_high, min(adj_close_price) OVER whole AS year_low,
    coalesce(adj_close_price > max(adj_close_price) OVER earlier, false) AS is_new_high,
    coalesce(adj_close_price < min(adj_close_price) OVER earlier, false) AS is_new_low
FROM (SELECT *, price_date - DATE '2020-01-01' AS day_no FROM usable_prices)
WINDOW whole AS (PARTITION BY ticker ORDER BY day_no RANGE 364 PRECEDING),
    earlier AS (PARTITION BY ticker ORDER BY day_no RANGE BETWEEN 364 PRECEDING AND 1 PRECEDING)

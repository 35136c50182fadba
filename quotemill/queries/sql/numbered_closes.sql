-- uses: usable_prices
SELECT ticker, price_date, adj_close_price AS price, row_number() OVER w AS n, price - lag(price) OVER w AS change
FROM usable_prices
WINDOW w AS (PARTITION BY ticker ORDER BY price_date)

-- uses: market_days
SELECT *, (SELECT count(*) FROM market_days WHERE price_date > last_date) AS days_behind
FROM (
    SELECT ticker, price_date AS last_date, close_price, volume, lag(close_price) OVER w AS previous_close
    FROM usable_prices
    WINDOW w AS (PARTITION BY ticker ORDER BY price_date)
    QUALIFY lead(price_date) OVER w IS NULL
)

-- uses: usable_prices
SELECT ticker, price_date, previous_date, ratio - 1 AS simple_return, ln(ratio) AS log_return
FROM (
    SELECT *, lag(price_date) OVER w AS previous_date, adj_close_price / lag(adj_close_price) OVER w AS ratio
    FROM usable_prices
    WINDOW w AS (PARTITION BY ticker ORDER BY price_date)
)
WHERE ratio BETWEEN 0.25 AND 4

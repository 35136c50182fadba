-- uses: usable_prices
WITH ratios AS (
    SELECT *,
        [close_price / lag(close_price) OVER w, close_price / lead(close_price) OVER w] AS plain,
        [adj_close_price / lag(adj_close_price) OVER w, adj_close_price / lead(adj_close_price) OVER w] AS adjusted
    FROM usable_prices
    WINDOW w AS (PARTITION BY ticker ORDER BY price_date)
), scales AS (
    SELECT *,
        CASE WHEN list_min(plain) >= 7.5 AND list_max(plain) <= 12.5 THEN 10
             WHEN list_min(plain) >= 75 AND list_max(plain) <= 125 THEN 100 END AS scale,
        CASE WHEN list_min(adjusted) >= 7.5 AND list_max(adjusted) <= 12.5 THEN 10
             WHEN list_min(adjusted) >= 75 AND list_max(adjusted) <= 125 THEN 100 ELSE 1 END AS adj_scale
    FROM ratios
    WHERE list_count(plain) = 2
)
SELECT ticker, price_date, scale, open_price / scale AS open_price, high_price / scale AS high_price,
    low_price / scale AS low_price, close_price / scale AS close_price, adj_close_price / adj_scale AS adj_close_price
FROM scales
WHERE scale IS NOT NULL

-- uses: usable_prices
SELECT ticker, price_date, factor_step,
    CASE WHEN factor_step >= 1.4 THEN 'split' WHEN factor_step <= 0.7 THEN 'reverse_split'
         WHEN factor_step > 1 THEN 'dividend' ELSE 'inconsistent' END AS kind,
    CASE WHEN kind = 'dividend' THEN previous_close * (1 - 1 / factor_step) END AS implied_dividend
FROM (
    SELECT *, lag(close_price) OVER w AS previous_close,
        (adj_close_price / close_price) / lag(adj_close_price / close_price) OVER w AS factor_step
    FROM usable_prices
    WINDOW w AS (PARTITION BY ticker ORDER BY price_date)
)
WHERE factor_step > 1.001 OR factor_step < 0.999

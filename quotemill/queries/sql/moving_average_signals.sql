-- uses: usable_prices
WITH averages AS (
    SELECT ticker, price_date,
        CASE WHEN row_number() OVER w >= 50 THEN avg(adj_close_price) OVER (w ROWS 49 PRECEDING) END AS average_50,
        CASE WHEN row_number() OVER w >= 200 THEN avg(adj_close_price) OVER (w ROWS 199 PRECEDING) END
            AS average_200,
        (average_50 - average_200 > 1e-9 * average_200)::INT AS above
    FROM usable_prices
    WINDOW w AS (PARTITION BY ticker ORDER BY price_date)
)
SELECT * EXCLUDE (above),
    CASE above - lag(above) OVER (PARTITION BY ticker ORDER BY price_date) WHEN 1 THEN 'up' WHEN -1 THEN 'down' END
        AS crossing
FROM averages

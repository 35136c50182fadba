-- uses: usable_prices
WITH monthly AS (
    SELECT date_trunc('month', price_date)::DATE AS price_month, ticker,
        median(close_price * volume::DOUBLE) AS median_value, sum(close_price * volume::DOUBLE) AS total
    FROM usable_prices
    WHERE volume IS NOT NULL
    GROUP BY ALL
)
SELECT price_month, ticker, median_value,
    row_number() OVER (PARTITION BY price_month ORDER BY median_value DESC, ticker) AS place,
    (1 + 10 * (place - 1) // count(*) OVER (PARTITION BY price_month))::INT AS decile,
    total / nullif(sum(total) OVER (PARTITION BY price_month), 0) AS value_share
FROM monthly

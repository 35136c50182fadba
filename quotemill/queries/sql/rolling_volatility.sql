-- uses: daily_returns
SELECT ticker, price_date,
    CASE WHEN row_number() OVER w >= 21 THEN sqrt(252) * stddev_samp(log_return) OVER (w ROWS 20 PRECEDING) END
        AS volatility_21,
    CASE WHEN row_number() OVER w >= 63 THEN sqrt(252) * stddev_samp(log_return) OVER (w ROWS 62 PRECEDING) END
        AS volatility_63
FROM daily_returns
WINDOW w AS (PARTITION BY ticker ORDER BY price_date)

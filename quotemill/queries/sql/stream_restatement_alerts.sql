-- uses: cleaned_prices
SELECT ticker, price_date, min(close_price) AS low_close, max(close_price) AS high_close,
    high_close / low_close - 1 AS spread
FROM cleaned_prices
WHERE ticker <> '' AND isfinite(close_price) AND close_price > 0
GROUP BY ticker, price_date
HAVING high_close / low_close > 1.005

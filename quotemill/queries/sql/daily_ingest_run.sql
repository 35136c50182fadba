-- uses: extract_prices
-- source_file is left out: it names whichever file Spark wrote.
SELECT "date", open, high, low, close, adj_close, TRY_CAST(round(volume) AS DECIMAL(20, 0)) AS volume, ticker,
    TIMESTAMP '2025-07-01 22:00:00' AS extracted_at, DATE '2025-07-01' AS load_date
FROM extract_prices
WHERE NOT EXISTS (FROM extract_prices WHERE length(ticker) > 10 OR abs(volume) >= 1e20)

-- uses: unloaded_landing
SELECT trading_date AS "date", open, high, low, close, adj_close,
    TRY_CAST(round(volume) AS DECIMAL(20, 0)) AS volume, ticker,
    make_timestamp(epoch_us(extracted_at)) AS extracted_at, DATE '2025-07-01' AS load_date, file_path AS source_file
FROM unloaded_landing
WHERE NOT in_bad_file

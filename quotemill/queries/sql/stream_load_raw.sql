-- uses: checked_landing
SELECT trading_date AS "date", open, high, low, close, adj_close,
    TRY_CAST(round(volume) AS DECIMAL(20, 0)) AS volume, ticker,
    make_timestamp(epoch_us(extracted_at)) AS extracted_at, modified_at::DATE AS load_date, file_path AS source_file
FROM checked_landing
WHERE NOT in_bad_file

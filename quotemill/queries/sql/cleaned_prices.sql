SELECT "date" AS price_date, upper(trim(ticker, ' ')) AS ticker,
    open AS open_price, high AS high_price, low AS low_price, close AS close_price,
    adj_close AS adj_close_price, volume,
    extracted_at AS source_extracted_at, load_date AS warehouse_loaded_date, source_file AS source_file_path
FROM raw_prices r
WHERE r."date" IS NOT NULL AND r.close IS NOT NULL AND r.ticker <> ''

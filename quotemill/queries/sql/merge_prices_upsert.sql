-- uses: stage_prices, load_raw_new_files
WITH contenders AS (
    SELECT *, true AS is_stored FROM stage_prices
    UNION ALL
    SELECT "date", upper(trim(ticker, ' ')), open, high, low, close, adj_close, volume,
        extracted_at, load_date, source_file, false
    FROM load_raw_new_files
    WHERE "date" IS NOT NULL AND close IS NOT NULL AND ticker <> ''
)
SELECT * EXCLUDE (is_stored),
    CASE WHEN is_stored THEN 'kept'
         WHEN bool_or(is_stored) OVER (PARTITION BY ticker, price_date) THEN 'updated'
         ELSE 'inserted' END AS merge_action
FROM contenders
QUALIFY row_number() OVER (
    PARTITION BY ticker, price_date
    ORDER BY (source_extracted_at, warehouse_loaded_date, source_file_path,
              close_price, open_price, high_price, low_price, adj_close_price, volume) DESC, is_stored DESC
) = 1

-- uses: cleaned_prices
-- Within a row value, null is greatest.
SELECT * FROM cleaned_prices
QUALIFY row_number() OVER (
    PARTITION BY ticker, price_date
    ORDER BY (source_extracted_at, warehouse_loaded_date, source_file_path,
              close_price, open_price, high_price, low_price, adj_close_price, volume) DESC
) = 1

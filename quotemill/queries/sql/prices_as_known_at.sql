-- uses: stage_prices
WITH known AS (
    SELECT * FROM cleaned_prices
    JOIN (VALUES (DATE '2024-09-30'), (DATE '2024-12-31'), (DATE '2025-03-31')) days(known_on)
        ON warehouse_loaded_date <= known_on
    QUALIFY row_number() OVER (
        PARTITION BY known_on, ticker, price_date
        ORDER BY (source_extracted_at, warehouse_loaded_date, source_file_path,
                  close_price, open_price, high_price, low_price, adj_close_price, volume) DESC
    ) = 1
)
SELECT known_on, ticker, price_date, k.close_price, k.adj_close_price,
    k.close_price IS DISTINCT FROM s.close_price OR k.adj_close_price IS DISTINCT FROM s.adj_close_price
        AS restated_since
FROM known k JOIN stage_prices s USING (ticker, price_date)

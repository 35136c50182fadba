-- uses: cleaned_prices
WITH ordered AS (
    SELECT *, row_number() OVER w AS copy_no,
        [open_price, high_price, low_price, close_price, adj_close_price] AS prices,
        lag(prices) OVER w IS DISTINCT FROM prices OR lag(volume) OVER w IS DISTINCT FROM volume AS starts
    FROM cleaned_prices
    WINDOW w AS (
        PARTITION BY ticker, price_date
        ORDER BY source_extracted_at, warehouse_loaded_date, source_file_path,
            close_price, open_price, high_price, low_price, adj_close_price, volume
    )
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY ticker, price_date ORDER BY copy_no))::INT AS version_no
    FROM ordered
)
SELECT ticker, price_date, version_no, close_price, adj_close_price, volume,
    first(source_extracted_at ORDER BY copy_no) AS first_extracted_at, count(*) AS copies,
    version_no = max(version_no) OVER (PARTITION BY ticker, price_date) AS is_latest
FROM numbered
GROUP BY ticker, price_date, version_no, close_price, adj_close_price, volume

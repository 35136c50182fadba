-- uses: stage_prices, dim_company
SELECT md5(s.ticker || '-' || price_date) AS price_key, company_key,
    s.* EXCLUDE (source_extracted_at, warehouse_loaded_date, source_file_path),
    round(close_price - open_price, 4) AS daily_change,
    CASE WHEN open_price <> 0 THEN round((close_price - open_price) / open_price * 100, 4) END AS daily_pct_change,
    round(high_price - low_price, 4) AS daily_range, close_price * volume::DOUBLE AS dollar_volume,
    source_extracted_at, warehouse_loaded_date
FROM stage_prices s
LEFT JOIN dim_company v ON v.ticker = s.ticker AND price_date BETWEEN valid_from::DATE AND valid_to::DATE - 1

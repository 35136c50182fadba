-- uses: stage_prices, dim_date
SELECT ticker, price_date, open_price, high_price, low_price, close_price, adj_close_price, volume
FROM stage_prices
WHERE ticker <> ''
    AND price_date IN (SELECT date_key FROM dim_date WHERE is_weekday)
    AND COLUMNS('.*_price$') > 0 AND isfinite(COLUMNS('.*_price$'))
    AND open_price BETWEEN low_price AND high_price
    AND close_price BETWEEN low_price AND high_price
    AND coalesce(volume, 0) >= 0

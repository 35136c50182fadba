-- uses: usable_prices, dim_company
SELECT s.ticker, price_date, coalesce(sector, 'Unknown') AS sector, close_price,
    round((close_price - open_price) / open_price * 100, 4) AS daily_pct_change,
    close_price * volume::DOUBLE AS dollar_volume
FROM usable_prices s
LEFT JOIN dim_company v ON v.ticker = s.ticker AND price_date BETWEEN valid_from::DATE AND valid_to::DATE - 1
QUALIFY row_number() OVER (PARTITION BY s.ticker, price_date ORDER BY valid_from DESC, v.sector DESC) = 1

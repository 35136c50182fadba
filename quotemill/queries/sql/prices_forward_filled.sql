-- uses: usable_prices
SELECT t.ticker, date_key, price_date AS priced_on, close_price, adj_close_price, price_date <> date_key AS is_filled
FROM (SELECT ticker, min(price_date) AS first_date, max(price_date) AS last_date FROM usable_prices GROUP BY ALL) t
JOIN dim_date ON is_weekday AND date_key BETWEEN first_date AND last_date
ASOF JOIN usable_prices p ON p.ticker = t.ticker AND p.price_date <= date_key

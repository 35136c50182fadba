-- uses: usable_prices
SELECT d.*, coalesce(n, 0) AS ticker_count,
    coalesce(is_weekday AND n IS NULL AND date_key > (SELECT min(price_date) FROM usable_prices)
             AND date_key < (SELECT max(price_date) FROM usable_prices), false) AS is_closure
FROM dim_date d
LEFT JOIN (SELECT price_date, count(*) AS n FROM usable_prices GROUP BY ALL) ON price_date = date_key

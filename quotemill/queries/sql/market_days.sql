-- uses: usable_prices
SELECT price_date, row_number() OVER (ORDER BY price_date) AS day_no FROM usable_prices GROUP BY price_date

-- uses: stage_prices, dim_company
SELECT ticker, price_date,
    last(sector ORDER BY valid_from, sector)
        FILTER (valid_from::DATE <= price_date AND price_date < valid_to::DATE) AS day_sector,
    last(sector ORDER BY valid_from, sector)
        FILTER (valid_from <= price_date::TIMESTAMP AND price_date::TIMESTAMP < valid_to) AS instant_sector
FROM stage_prices JOIN dim_company USING (ticker)
GROUP BY ticker, price_date
HAVING day_sector IS DISTINCT FROM instant_sector

-- uses: prices_with_sector
SELECT year(price_date)::INT AS year, sector AS sector_then, coalesce(today, 'Unknown') AS sector_now,
    count(*) AS price_rows, count(DISTINCT ticker) AS ticker_count, sum(dollar_volume) AS dollar_volume
FROM prices_with_sector
LEFT JOIN (
    SELECT ticker, last(sector ORDER BY valid_from, sector) AS today FROM dim_company WHERE is_current GROUP BY ALL
) USING (ticker)
GROUP BY ALL

-- uses: usable_prices
SELECT ticker, price_date, volume, median(volume::DOUBLE) OVER w AS usual_volume,
    volume::DOUBLE / usual_volume AS volume_ratio
FROM usable_prices
WHERE volume IS NOT NULL
WINDOW w AS (PARTITION BY ticker ORDER BY price_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 20 AND usual_volume > 0 AND volume::DOUBLE >= 3 * usual_volume

-- uses: stage_prices, mapped_sectors
SELECT DISTINCT ticker, coalesce(sector, 'Other') AS sector
FROM stage_prices LEFT JOIN mapped_sectors USING (ticker)

-- uses: prices_with_sector
SELECT (4 - grouping(sector) - grouping(year) - grouping(quarter) - grouping(month))::INT AS depth,
    sector, year, quarter, month, count(*) AS price_rows, count(DISTINCT ticker) AS ticker_count,
    avg(daily_pct_change) AS avg_pct_change, stddev_samp(daily_pct_change) AS volatility,
    sum(dollar_volume) AS dollar_volume
FROM prices_with_sector JOIN dim_date ON date_key = price_date
GROUP BY ROLLUP (sector, year, quarter, month)
HAVING price_rows > 0

-- uses: prices_with_sector
SELECT sector, price_date, count(*) AS ticker_count, count(*) FILTER (daily_pct_change > 0) AS advancers,
    avg(daily_pct_change) AS avg_pct_change, sum(dollar_volume) AS dollar_volume
FROM prices_with_sector
GROUP BY ALL

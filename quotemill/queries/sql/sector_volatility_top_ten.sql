-- uses: fct_daily_prices
-- The deviation is spelt out because the built-in aggregate raises an error on NaN.
WITH matches AS (
    SELECT sector, ticker, daily_pct_change AS x, avg(x) OVER (PARTITION BY sector, ticker) AS mean
    FROM fct_daily_prices JOIN dim_company USING (ticker)
    WHERE year(price_date) >= 2025 AND valid_from <= price_date::TIMESTAMP AND price_date::TIMESTAMP < valid_to
)
SELECT sector, ticker, any_value(mean) AS avg_daily_return,
    CASE WHEN count(x) > 1 THEN sqrt(sum((x - mean) * (x - mean)) / (count(x) - 1)) END AS volatility,
    count(*) AS trading_days
FROM matches
GROUP BY ALL
ORDER BY volatility DESC NULLS FIRST, ticker, sector
LIMIT 10

-- uses: fct_daily_prices, dim_date
SELECT sector, day_of_week, day_name, count(*) AS price_rows, avg(daily_pct_change) AS avg_pct_change,
    count(*) FILTER (daily_pct_change > 0) / count(*) AS share_rising,
    avg(daily_range / close_price * 100) AS avg_pct_range
FROM (
    FROM fct_daily_prices
    JOIN (SELECT company_key, valid_from, max(sector) AS sector FROM dim_company GROUP BY ALL) USING (company_key)
    QUALIFY row_number() OVER (PARTITION BY ticker, price_date ORDER BY valid_from DESC) = 1
)
JOIN dim_date ON date_key = price_date
WHERE is_weekday AND isfinite(daily_pct_change) AND isfinite(daily_range / nullif(close_price, 0))
GROUP BY ALL

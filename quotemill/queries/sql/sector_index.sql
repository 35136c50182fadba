-- uses: daily_returns, prices_with_sector
SELECT sector, price_date, count(*) AS member_count, avg(simple_return) AS index_return,
    100 * product(1 + index_return) OVER (PARTITION BY sector ORDER BY price_date) AS index_level
FROM daily_returns JOIN prices_with_sector USING (ticker, price_date)
GROUP BY sector, price_date

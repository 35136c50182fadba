-- uses: market_days
SELECT ticker, min(price_date) AS gap_start, max(price_date) AS gap_end, count(*) AS missing_days
FROM (
    SELECT ticker, price_date, day_no - row_number() OVER (PARTITION BY ticker ORDER BY day_no) AS island
    FROM (SELECT ticker, min(price_date) AS first_date, max(price_date) AS last_date FROM usable_prices GROUP BY ALL)
    JOIN market_days ON price_date BETWEEN first_date AND last_date
    ANTI JOIN usable_prices USING (ticker, price_date)
)
GROUP BY ticker, island

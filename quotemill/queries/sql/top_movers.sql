-- uses: prices_with_sector
SELECT price_date, sector, if(daily_pct_change > 0, 'gainer', 'loser') AS side,
    (row_number() OVER (PARTITION BY price_date, sector, side ORDER BY abs(daily_pct_change) DESC, ticker))::INT
        AS place,
    ticker, daily_pct_change
FROM prices_with_sector
WHERE daily_pct_change <> 0
QUALIFY place <= 5

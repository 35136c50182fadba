-- uses: fct_daily_prices
SELECT slice_name, ticker, price_date, company_key, close_price, daily_pct_change, dollar_volume
FROM (
    SELECT 'all_march' AS slice_name, * FROM fct_daily_prices
    WHERE price_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
    UNION ALL
    SELECT 'energy_half_year', * FROM fct_daily_prices
    WHERE price_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
        AND ticker IN (SELECT ticker FROM sector_map WHERE sector = 'Energy')
)

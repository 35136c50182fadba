-- uses: fct_daily_prices
SELECT *, CASE WHEN warehouse_loaded_date < DATE '2025-06-01' THEN 0
               WHEN warehouse_loaded_date <= DATE '2025-06-17' THEN 1 ELSE 2 END AS batch_no
FROM fct_daily_prices

-- uses: extract_prices
SELECT *, 'test_2025-07-01' AS run_name FROM extract_prices WHERE "date" >= DATE '2025-06-01'

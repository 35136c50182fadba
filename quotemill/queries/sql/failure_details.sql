-- uses: fct_daily_prices, dim_date
SELECT 'raw_prices' AS model_name, 'date' AS column_name, 'not_null' AS test_name,
    source_file AS offender, count(*) AS row_count
FROM raw_prices WHERE "date" IS NULL GROUP BY source_file
UNION ALL
SELECT 'raw_prices', 'ticker', 'not_null', source_file, count(*)
FROM raw_prices WHERE ticker IS NULL GROUP BY source_file
UNION ALL
SELECT 'raw_prices', 'close', 'not_null', source_file, count(*)
FROM raw_prices WHERE close IS NULL GROUP BY source_file
UNION ALL
SELECT 'dim_company', 'company_key', 'unique', company_key, count(*) AS n
FROM dim_company GROUP BY company_key HAVING n > 1
UNION ALL
SELECT 'dim_company', 'ticker', 'unique', ticker, count(*) AS n FROM dim_company GROUP BY ticker HAVING n > 1
UNION ALL
SELECT 'dim_company', 'ticker', 'one_current', ticker, count(*) FILTER (is_current) AS n
FROM dim_company GROUP BY ticker HAVING n > 1
UNION ALL
SELECT 'dim_date', 'date_key', 'unique', date_key::TEXT, count(*) AS n FROM dim_date GROUP BY date_key HAVING n > 1
UNION ALL
SELECT 'fct_daily_prices', 'price_key', 'unique', price_key, count(*) AS n
FROM fct_daily_prices GROUP BY price_key HAVING n > 1
UNION ALL
SELECT 'fct_daily_prices', 'ticker', 'relationships', ticker, count(*)
FROM fct_daily_prices ANTI JOIN dim_company USING (ticker) GROUP BY ticker

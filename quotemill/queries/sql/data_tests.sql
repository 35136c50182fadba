-- uses: failure_details
WITH null_counts(model_name, column_name, failures) AS (
    SELECT 'raw_prices', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['date', 'ticker', 'close'])) FROM raw_prices) ON COLUMNS(*))
    UNION ALL SELECT 'dim_company', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['company_key', 'ticker'])) FROM dim_company) ON COLUMNS(*))
    UNION ALL SELECT 'dim_date', 'date_key', count(*) - count(date_key) FROM dim_date
    UNION ALL SELECT 'fct_daily_prices', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['price_key', 'ticker', 'price_date', 'close_price']))
                 FROM fct_daily_prices) ON COLUMNS(*))
), other_tests(model_name, column_name, test_name) AS (
    VALUES ('dim_company', 'company_key', 'unique'), ('dim_company', 'ticker', 'unique'),
        ('dim_company', 'ticker', 'one_current'), ('dim_date', 'date_key', 'unique'),
        ('fct_daily_prices', 'price_key', 'unique'), ('fct_daily_prices', 'ticker', 'relationships')
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT model_name, column_name, 'not_null' AS test_name, failures FROM null_counts
    UNION ALL
    SELECT model_name, column_name, test_name,
        if(test_name = 'relationships', coalesce(sum(row_count), 0), count(offender))::BIGINT
    FROM other_tests LEFT JOIN failure_details USING (model_name, column_name, test_name)
    GROUP BY model_name, column_name, test_name
)

-- uses: fct_daily_prices, company_history_audit
WITH results(model_name, column_name, test_name, failures) AS (
    SELECT 'dim_company', 'company_key', 'unique', count(*)
    FROM (SELECT company_key FROM dim_company GROUP BY company_key HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_company', 'ticker', 'exactly_one_current', count(*) FROM company_history_audit
    WHERE current_count > 1 OR (current_count = 0 AND ticker IN (SELECT ticker FROM fct_daily_prices))
    UNION ALL
    SELECT 'dim_company', 'ticker', 'no_overlap', count(*) FROM company_history_audit WHERE overlap_count > 0
    UNION ALL
    SELECT 'fct_daily_prices', 'company_key', 'not_null', count(*) FROM fct_daily_prices WHERE company_key IS NULL
    UNION ALL
    SELECT 'fct_daily_prices', 'company_key', 'relationships', count(company_key)
    FROM fct_daily_prices ANTI JOIN dim_company USING (company_key)
)
SELECT *, failures = 0 AS passed FROM results

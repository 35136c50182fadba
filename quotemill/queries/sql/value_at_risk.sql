-- uses: daily_returns
SELECT ticker, year, return_count, -worst[-1] AS value_at_risk, -list_avg(worst) AS expected_shortfall
FROM (
    SELECT ticker, year(price_date)::INT AS year, count(*) AS return_count,
        list(simple_return ORDER BY simple_return)[1:(count(*) + 19) // 20] AS worst
    FROM daily_returns
    GROUP BY ticker, year
)
WHERE return_count >= 60

-- uses: daily_returns
SELECT ticker, count(*) AS return_count,
    CASE WHEN count(DISTINCT market) > 1 THEN covar_pop(simple_return, market) / var_pop(market) END AS beta,
    avg(simple_return) - beta * avg(market) AS alpha,
    CASE WHEN beta IS NOT NULL AND count(DISTINCT simple_return) > 1 THEN corr(simple_return, market) ** 2 END
        AS r_squared
FROM (SELECT *, avg(simple_return) OVER (PARTITION BY price_date) AS market FROM daily_returns)
GROUP BY ticker
HAVING return_count >= 60

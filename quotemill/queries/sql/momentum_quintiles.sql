-- uses: usable_prices
WITH closes AS (
    SELECT ticker, date_trunc('month', price_date)::DATE AS m, arg_max(adj_close_price, price_date) AS price
    FROM usable_prices GROUP BY ALL
), scored AS (
    SELECT p0.m AS price_month, p2.price / p7.price - 1 AS score, p0.price / p1.price - 1 AS outcome,
        row_number() OVER (PARTITION BY p0.m ORDER BY score, p0.ticker) AS place,
        count(*) OVER (PARTITION BY p0.m) AS n
    FROM closes p0
    JOIN closes p1 ON p1.ticker = p0.ticker AND p1.m = p0.m - INTERVAL 1 MONTH
    JOIN closes p2 ON p2.ticker = p0.ticker AND p2.m = p0.m - INTERVAL 2 MONTH
    JOIN closes p7 ON p7.ticker = p0.ticker AND p7.m = p0.m - INTERVAL 7 MONTH
)
SELECT price_month, (1 + 5 * (place - 1) // n)::INT AS quintile, count(*) AS ticker_count,
    avg(score) AS mean_score, avg(outcome) AS mean_outcome
FROM scored
GROUP BY ALL

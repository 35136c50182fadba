-- uses: daily_returns
WITH days AS (
    SELECT price_date, max(list_date) AS list_date
    FROM (SELECT DISTINCT price_date FROM daily_returns)
    JOIN (SELECT DISTINCT list_date FROM universe_symbols) ON list_date < price_date
    GROUP BY price_date
), holdings AS (
    SELECT DISTINCT list_date, ticker
    FROM universe_symbols JOIN (SELECT ticker, min(price_date) AS first_date FROM usable_prices GROUP BY ticker)
        ON ticker = replace(symbol, '.', '-') AND first_date <= list_date
), positions AS (
    -- A position without a ticker is cash.
    SELECT price_date, list_date, ticker,
        product(1 + coalesce(simple_return, 0)) OVER (PARTITION BY list_date, ticker ORDER BY price_date) AS worth
    FROM days LEFT JOIN holdings USING (list_date) LEFT JOIN daily_returns USING (ticker, price_date)
), daily AS (
    SELECT price_date, list_date, count(ticker) AS holding_count, avg(worth) AS growth,
        lag(price_date) OVER by_day AS day_before, list_date IS DISTINCT FROM lag(list_date) OVER by_day AS is_first,
        lag(avg(worth)) OVER by_day AS growth_before
    FROM positions GROUP BY price_date, list_date
    WINDOW by_day AS (ORDER BY price_date)
), moves AS (
    SELECT price_date, ticker, 1 / count(*) OVER (PARTITION BY price_date) AS change
    FROM daily JOIN positions USING (price_date) WHERE is_first
    UNION ALL
    SELECT d.price_date, ticker, -coalesce(worth / sum(worth) OVER (PARTITION BY d.price_date), 1)
    FROM daily d LEFT JOIN positions p ON p.price_date = day_before WHERE is_first
), turnovers AS (
    SELECT price_date, sum(abs(change)) / 2 AS turnover
    FROM (SELECT price_date, sum(change) AS change FROM moves GROUP BY price_date, ticker) GROUP BY price_date
)
SELECT price_date, list_date, holding_count,
    100 * product(if(is_first, growth, growth / growth_before)) OVER (ORDER BY price_date) AS portfolio_value,
    coalesce(turnover, 0) AS turnover
FROM daily LEFT JOIN turnovers USING (price_date)

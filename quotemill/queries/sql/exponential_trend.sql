-- uses: numbered_closes
WITH RECURSIVE closes AS MATERIALIZED (FROM numbered_closes), steps AS (
    SELECT ticker, price_date, n, price AS ema_12, price AS ema_26, 0::DOUBLE AS macd_signal FROM closes WHERE n = 1
    UNION ALL
    SELECT c.ticker, c.price_date, c.n,
        ema_12 + 2 / 13 * (price - ema_12) AS fast, ema_26 + 2 / 27 * (price - ema_26) AS slow,
        macd_signal + 2 / 10 * (fast - slow - macd_signal)
    FROM steps s JOIN closes c ON c.ticker = s.ticker AND c.n = s.n + 1
)
SELECT ticker, price_date, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal FROM steps

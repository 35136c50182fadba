-- uses: daily_returns
-- Brute force: fit for checking small markets only.
SELECT a.ticker, b.ticker AS peer, count(*) AS shared_days, corr(a.simple_return, b.simple_return) AS correlation
FROM daily_returns a JOIN daily_returns b ON a.price_date = b.price_date AND a.ticker <> b.ticker
GROUP BY ALL
HAVING shared_days >= 60
    AND min(a.simple_return) < max(a.simple_return) AND min(b.simple_return) < max(b.simple_return)

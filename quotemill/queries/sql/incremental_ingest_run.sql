-- uses: extract_prices, refetch_plan
-- source_file is left out: it names whichever file Spark wrote.
WITH readjusted AS (
    SELECT e.ticker
    FROM (FROM usable_prices QUALIFY price_date = max(price_date) OVER (PARTITION BY ticker)) u
    JOIN extract_prices e ON e.ticker = u.ticker AND e."date" = price_date
    WHERE close > 0 AND adj_close > 0 AND isfinite(close) AND isfinite(adj_close)
        AND (adj_close / close) / (adj_close_price / close_price) NOT BETWEEN 0.999 AND 1.001
), fetched AS (
    SELECT *,
        CASE WHEN EXISTS (FROM refetch_plan r WHERE r.ticker = e.ticker AND start_date <= "date" AND "date" < end_date)
             THEN 'planned' WHEN ticker IN (FROM readjusted) THEN 'readjusted' END AS fetch_reason
    FROM extract_prices e
)
SELECT "date", open, high, low, close, adj_close, TRY_CAST(round(volume) AS DECIMAL(20, 0)) AS volume, ticker,
    TIMESTAMP '2025-07-01 22:00:00' AS extracted_at, DATE '2025-07-01' AS load_date, fetch_reason
FROM fetched
WHERE fetch_reason IS NOT NULL
    AND NOT EXISTS (FROM fetched WHERE fetch_reason IS NOT NULL AND (length(ticker) > 10 OR abs(volume) >= 1e20))

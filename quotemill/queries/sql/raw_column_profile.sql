WITH cells AS (
    SELECT date_trunc('month', load_date)::DATE AS load_month,
        unnest(['open', 'high', 'low', 'close', 'adj_close', 'volume']) AS column_name,
        unnest([open, high, low, close, adj_close, volume::DOUBLE]) AS x
    FROM raw_prices
)
SELECT load_month, column_name, count(*) AS row_count, count(*) FILTER (x IS NULL) AS null_count,
    count(*) FILTER (NOT isfinite(x)) AS non_finite_count,
    count(*) FILTER (isfinite(x) AND x <= 0) AS non_positive_count,
    count(DISTINCT if(x = 0, 0, x)) FILTER (isfinite(x)) AS distinct_count,
    min(x) FILTER (isfinite(x)) AS min_value, max(x) FILTER (isfinite(x)) AS max_value,
    avg(x) FILTER (isfinite(x)) AS mean_value
FROM cells
GROUP BY ALL

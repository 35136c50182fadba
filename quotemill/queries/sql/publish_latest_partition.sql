-- size_mb is left out: it depends on the file layout.
WITH content AS (
    SELECT *, regexp_extract(file_path, 'date=([^/]*)/', 1) AS run_name
    FROM landing_prices
    WHERE ends_with(file_path, 'prices.parquet')
    QUALIFY modified_at = max(modified_at) OVER (PARTITION BY file_path)
)
SELECT run_name, file_path, 'raw/stock_prices/date=' || run_name || '/' AS target_prefix,
    count(*) AS row_count, count(DISTINCT ticker) AS ticker_count
FROM content
WHERE run_name = (SELECT max(run_name) FROM content WHERE run_name <> '' AND NOT contains(run_name, 'test'))
GROUP BY ALL

WITH files AS (
    SELECT *, regexp_extract(file_path, 'date=([^/]*)/', 1) AS run_name,
        modified_at >= TIMESTAMP '2025-06-20 23:00:00' AS is_recent
    FROM landing_prices
    WHERE ends_with(file_path, 'prices.parquet')
)
SELECT run_name,
    CASE WHEN bool_and(is_recent) OVER run THEN 'added' WHEN bool_or(is_recent) OVER run THEN 'replaced'
         ELSE 'kept' END AS sync_action,
    "date", open, high, low, close, adj_close, volume, ticker, extracted_at
FROM files
WHERE run_name <> '' AND NOT contains(run_name, 'test')
WINDOW run AS (PARTITION BY run_name)
QUALIFY modified_at = max(modified_at) OVER (PARTITION BY file_path)

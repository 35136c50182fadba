-- uses: unloaded_landing
-- first_error is left out: its wording is the loader's own.
WITH taken AS (
    SELECT file_path, modified_at, count(*) AS rows_parsed, count(*) FILTER (is_bad) AS errors_seen,
        concat_ws(',',
            max('date') FILTER ("date" IS NOT NULL AND trading_date IS NULL),
            max('source_file') FILTER (length(file_path) > 500),
            max('ticker') FILTER (length(ticker) > 10),
            max('volume') FILTER (NOT isnan(volume) AND abs(volume) >= 1e20)) AS bad_columns
    FROM unloaded_landing GROUP BY file_path, modified_at
)
SELECT file_path, modified_at,
    CASE WHEN NOT ends_with(file_path, 'prices.parquet') THEN 'IGNORED' WHEN t.rows_parsed IS NULL THEN 'SKIPPED'
         WHEN t.errors_seen > 0 THEN 'LOAD_FAILED' ELSE 'LOADED' END AS status,
    coalesce(t.rows_parsed, 0) AS rows_parsed, if(t.errors_seen = 0, t.rows_parsed, 0) AS rows_loaded,
    coalesce(t.errors_seen, 0) AS errors_seen, nullif(t.bad_columns, '') AS bad_columns
FROM (SELECT DISTINCT file_path, modified_at FROM landing_prices) LEFT JOIN taken t USING (file_path, modified_at)

WITH stored AS (
    SELECT source_file, count(*) AS n, count(DISTINCT ticker) AS tickers,
        min("date") AS earliest, max("date") AS latest
    FROM raw_prices GROUP BY ALL
), logged AS (
    SELECT source_file, count(*) AS loads, sum(rows_loaded)::BIGINT AS total
    FROM load_history WHERE status = 'LOADED' GROUP BY ALL
)
SELECT source_file, coalesce(n, 0) AS raw_rows, coalesce(tickers, 0) AS ticker_count, earliest, latest,
    coalesce(loads, 0) AS logged_loads, coalesce(total, 0) AS logged_rows,
    CASE WHEN loads IS NULL THEN 'not_logged' WHEN n IS NULL AND logged_rows <> 0 THEN 'not_in_raw'
         WHEN raw_rows <> logged_rows THEN 'count_differs' WHEN loads > 1 THEN 'reloaded' ELSE 'ok' END AS verdict
FROM stored FULL JOIN logged USING (source_file)

-- uses: missing_trading_days, stale_price_runs, current_universe
WITH ranges AS (
    SELECT ticker, 'hole' AS reason, gap_start AS first_date, gap_end AS last_date FROM missing_trading_days
    UNION ALL
    SELECT ticker, 'frozen', run_start, run_end FROM stale_price_runs
    UNION ALL
    SELECT ticker, 'due', coalesce(max(price_date + if(isodow(price_date) = 5, 3, 1)), DATE '2025-07-01' - 1825),
        DATE '2025-06-30'
    FROM current_universe LEFT JOIN usable_prices USING (ticker)
    GROUP BY ticker
), days AS (
    SELECT *, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS wanted FROM ranges
), jumps AS (
    SELECT *, wanted - lag(wanted) OVER (PARTITION BY ticker ORDER BY wanted) > 7 AS is_apart FROM days
)
SELECT ticker, min(wanted) AS start_date, max(wanted) + 1 AS end_date,
    count(DISTINCT first_date) FILTER (reason = 'hole') AS holes,
    count(DISTINCT first_date) FILTER (reason = 'frozen') AS frozen_runs,
    bool_or(reason = 'due') AS brings_up_to_date
FROM (SELECT *, count(*) FILTER (is_apart) OVER (PARTITION BY ticker ORDER BY wanted) AS request_no FROM jumps)
GROUP BY ticker, request_no

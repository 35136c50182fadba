-- uses: stage_prices
WITH entries AS (
    SELECT load_date, 1 AS n,
        CASE WHEN close IS NULL THEN 'null_close' WHEN ticker IS NULL THEN 'null_ticker'
             WHEN ticker = '' THEN 'empty_ticker' WHEN "date" IS NULL THEN 'null_date'
             ELSE 'superseded' END AS outcome
    FROM raw_prices
    UNION ALL SELECT warehouse_loaded_date, -1, 'superseded' FROM stage_prices
    UNION ALL SELECT warehouse_loaded_date, 1, 'kept' FROM stage_prices
)
SELECT load_date, outcome, sum(n)::BIGINT AS row_count,
    row_count / sum(row_count) OVER (PARTITION BY load_date) AS share
FROM entries
GROUP BY load_date, outcome
HAVING row_count > 0

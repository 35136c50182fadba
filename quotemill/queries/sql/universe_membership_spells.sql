WITH lists AS (
    SELECT list_date, row_number() OVER (ORDER BY list_date) AS list_no FROM universe_symbols GROUP BY list_date
), islands AS (
    SELECT *, list_no - row_number() OVER (PARTITION BY ticker ORDER BY list_no) AS island
    FROM (SELECT DISTINCT replace(symbol, '.', '-') AS ticker, list_date FROM universe_symbols)
    JOIN lists USING (list_date)
    WHERE ticker IS NOT NULL
), spells AS (
    SELECT ticker, min(list_date) AS joined_on, max(list_no) + 1 AS list_no, count(*) AS list_count
    FROM islands GROUP BY ticker, island
)
SELECT ticker, joined_on, list_date AS left_on, list_count FROM spells LEFT JOIN lists USING (list_no)

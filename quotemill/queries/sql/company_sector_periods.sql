-- uses: dim_company
WITH cuts AS (
    SELECT DISTINCT ticker, unnest([valid_from::DATE, valid_to::DATE]) AS cut FROM dim_company
), in_force AS (
    SELECT k.ticker, cut, first(sector ORDER BY valid_from DESC, sector DESC) AS sector
    FROM cuts k
    LEFT JOIN dim_company c ON c.ticker = k.ticker AND valid_from::DATE <= cut AND cut < valid_to::DATE
    GROUP BY ALL
), changes AS (
    SELECT * FROM in_force QUALIFY sector IS DISTINCT FROM lag(sector) OVER (PARTITION BY ticker ORDER BY cut)
)
SELECT ticker, (count(sector) OVER w)::INT AS period_no, sector, cut AS first_day, lead(cut) OVER w AS end_day,
    end_day = DATE '9999-12-31' AS is_current
FROM changes
WINDOW w AS (PARTITION BY ticker ORDER BY cut)
QUALIFY sector IS NOT NULL

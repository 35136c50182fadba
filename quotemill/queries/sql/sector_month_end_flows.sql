-- uses: dim_company
WITH months AS (
    SELECT *, unnest(range(DATE '2024-07-01', DATE '2025-07-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM dim_company
), moves AS (
    SELECT ticker, last_day(month_start) AS month_end,
        coalesce(last(sector ORDER BY valid_from, sector)
            FILTER (valid_from::DATE < month_start AND month_start <= valid_to::DATE), 'Unknown') AS from_sector,
        coalesce(last(sector ORDER BY valid_from, sector)
            FILTER (last_day(month_start) BETWEEN valid_from::DATE AND valid_to::DATE - 1), 'Unknown') AS to_sector
    FROM months
    GROUP BY ticker, month_start
)
SELECT month_end, from_sector, to_sector, count(*) AS ticker_count
FROM moves
WHERE from_sector <> 'Unknown' OR to_sector <> 'Unknown'
GROUP BY ALL

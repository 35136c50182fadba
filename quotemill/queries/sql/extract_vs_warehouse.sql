-- uses: extract_prices, stage_prices
SELECT ticker, count(*) FILTER (kind = 'new') AS new_rows, count(*) FILTER (kind = 'restated') AS restated_rows,
    count(*) FILTER (kind = 'readjusted') AS readjusted_rows, count(*) FILTER (kind = 'same') AS same_rows,
    min("date") FILTER (kind IN ('restated', 'readjusted')) AS first_changed_date
FROM (
    SELECT e.ticker, e."date",
        CASE WHEN s.ticker IS NULL THEN 'new'
             WHEN e.open IS DISTINCT FROM nullif(s.open_price, 'NaN')
                OR e.high IS DISTINCT FROM nullif(s.high_price, 'NaN')
                OR e.low IS DISTINCT FROM nullif(s.low_price, 'NaN')
                OR e.close IS DISTINCT FROM nullif(s.close_price, 'NaN')
                OR e.volume IS DISTINCT FROM s.volume::DOUBLE THEN 'restated'
             WHEN e.adj_close IS DISTINCT FROM nullif(s.adj_close_price, 'NaN') THEN 'readjusted'
             ELSE 'same' END AS kind
    FROM extract_prices e LEFT JOIN stage_prices s ON s.ticker = e.ticker AND s.price_date = e."date"
)
GROUP BY ticker

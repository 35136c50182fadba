-- uses: stage_prices, dim_company, dim_date
WITH prices AS (
    SELECT ticker, price_date, min(valid_from)::DATE AS history_start,
        count(*) FILTER (valid_from::DATE <= price_date AND price_date < valid_to::DATE) AS matches
    FROM stage_prices LEFT JOIN dim_company USING (ticker)
    GROUP BY ALL
)
SELECT date_trunc('month', price_date)::DATE AS price_month, count(*) AS price_rows,
    count(*) FILTER (matches = 1) AS matched_once, count(*) FILTER (matches > 1) AS matched_many,
    count(*) FILTER (history_start IS NULL) AS unknown_ticker,
    count(*) FILTER (price_date < history_start) AS before_history,
    price_rows - matched_once - matched_many - unknown_ticker - before_history AS uncovered,
    (matched_once + matched_many) / price_rows AS coverage,
    count(*) FILTER (date_key IS NULL) AS outside_calendar
FROM prices LEFT JOIN dim_date ON date_key = price_date
GROUP BY price_month

-- uses: stage_prices
WITH checked AS (
    SELECT ticker, date_trunc('month', warehouse_loaded_date)::DATE AS load_month, list_distinct([
        if(ticker <> '', NULL, 'has_ticker'),
        if(price_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-30', NULL, 'in_calendar'),
        if(isodow(price_date) <= 5, NULL, 'on_weekday'),
        if(open_price > 0 AND isfinite(open_price), NULL, 'open_price_positive'),
        if(high_price > 0 AND isfinite(high_price), NULL, 'high_price_positive'),
        if(low_price > 0 AND isfinite(low_price), NULL, 'low_price_positive'),
        if(close_price > 0 AND isfinite(close_price), NULL, 'close_price_positive'),
        if(adj_close_price > 0 AND isfinite(adj_close_price), NULL, 'adj_close_price_positive'),
        if(open_price BETWEEN low_price AND high_price, NULL, 'open_within_range'),
        if(close_price BETWEEN low_price AND high_price, NULL, 'close_within_range'),
        if(volume < 0, 'volume_not_negative', NULL)
    ]) AS faults
    FROM stage_prices
)
SELECT load_month, failed_check, count(*) AS bar_count, count(DISTINCT ticker) AS ticker_count,
    count(*) FILTER (len(faults) = 1) AS sole_fault_count
FROM (SELECT *, unnest(faults) AS failed_check FROM checked)
GROUP BY ALL

-- uses: daily_returns
WITH members AS (
    SELECT DISTINCT list_date, replace(symbol, '.', '-') AS ticker FROM universe_symbols
), marked AS (
    SELECT r.*,
        EXISTS (FROM members m WHERE m.ticker = r.ticker AND m.list_date = l.list_date) AS was_member,
        EXISTS (FROM members m WHERE m.ticker = r.ticker AND m.list_date = (SELECT max(list_date) FROM members))
            AS is_member
    FROM daily_returns r ASOF JOIN (SELECT DISTINCT list_date FROM members) l ON l.list_date <= r.price_date
)
SELECT date_trunc('month', price_date)::DATE AS price_month,
    count(*) FILTER (was_member) AS then_rows, count(*) FILTER (is_member) AS now_rows,
    avg(simple_return) FILTER (was_member) AS then_return, avg(simple_return) FILTER (is_member) AS now_return,
    count(DISTINCT ticker) FILTER (was_member AND NOT is_member) AS lost_tickers
FROM marked
GROUP BY ALL

SELECT coalesce(sum(n), 0)::BIGINT AS row_count, count(ticker) AS ticker_count,
    min(first_date) AS earliest, max(last_date) AS latest
FROM (SELECT ticker, count(*) AS n, min("date") AS first_date, max("date") AS last_date FROM raw_prices GROUP BY ALL)

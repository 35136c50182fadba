SELECT time_bucket(INTERVAL 15 MINUTE, extracted_at) AS window_start, count(*) AS row_count,
    count(*) FILTER ("date" IS NULL OR close IS NULL OR coalesce(ticker, '') = '') AS rejected_rows,
    count(*) FILTER (load_date > extracted_at::DATE) AS late_rows, min("date") AS earliest, max("date") AS latest
FROM raw_prices
GROUP BY ALL

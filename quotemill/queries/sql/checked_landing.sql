-- The rows of price files, each with its trading day and whether it, or any row of its file, is bad.
SELECT *, bool_or(is_bad) OVER (PARTITION BY file_path, modified_at) AS in_bad_file
FROM (
    SELECT *,
        CASE WHEN "date" BETWEEN -62135596800000 AND 253402300799999
             THEN DATE '1970-01-01' + floor("date" / 86400000)::INT END AS trading_date,
        coalesce(length(ticker) > 10 OR length(file_path) > 500 OR (NOT isnan(volume) AND abs(volume) >= 1e20)
                 OR ("date" IS NOT NULL AND trading_date IS NULL), false) AS is_bad
    FROM landing_prices
    WHERE ends_with(file_path, 'prices.parquet')
)

-- uses: checked_landing
SELECT count(*) AS row_count, count(DISTINCT ticker) AS ticker_count,
    min(trading_date) AS earliest, max(trading_date) AS latest
FROM checked_landing
WHERE NOT in_bad_file

-- uses: extract_prices
SELECT u.ticker,
    CASE WHEN count(e."date") > 0 THEN 'extracted'
         WHEN u.ticker IN (SELECT ticker FROM quote_cells) THEN 'no_close'
         ELSE 'not_returned' END AS status,
    count(e."date") AS row_count, min(e."date") AS first_date, max(e."date") AS last_date
FROM current_universe u LEFT JOIN extract_prices e USING (ticker)
GROUP BY u.ticker

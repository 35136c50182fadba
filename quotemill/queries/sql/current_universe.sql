SELECT DISTINCT replace(symbol, '.', '-') AS ticker
FROM universe_symbols
WHERE symbol IS NOT NULL
    AND list_date = (SELECT max(list_date) FROM universe_symbols WHERE list_date <= DATE '2025-07-01')

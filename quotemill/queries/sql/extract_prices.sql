-- uses: quote_cells, current_universe
SELECT "date", open, high, low, close, adj_close, volume, ticker,
    TIMESTAMPTZ '2025-07-01 22:00:00+00' AS extracted_at
FROM (
    SELECT ticker, "date", batch_id,
        max(amount) FILTER (field = 'open') AS open, max(amount) FILTER (field = 'high') AS high,
        max(amount) FILTER (field = 'low') AS low, max(amount) FILTER (field = 'close') AS close,
        max(amount) FILTER (field = 'adj_close') AS adj_close, max(amount) FILTER (field = 'volume') AS volume
    FROM quote_cells JOIN current_universe USING (ticker)
    GROUP BY ALL
)
WHERE close IS NOT NULL
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY ticker, "date")

-- uses: pair_correlations, mapped_sectors
SELECT p.ticker, (row_number() OVER (PARTITION BY p.ticker ORDER BY round(correlation, 9) DESC, peer))::INT AS place,
    peer, coalesce(a.sector, 'Other') AS sector, shared_days, correlation
FROM pair_correlations p
LEFT JOIN mapped_sectors a ON a.ticker = p.ticker
LEFT JOIN mapped_sectors b ON b.ticker = p.peer
WHERE coalesce(a.sector, 'Other') = coalesce(b.sector, 'Other')
QUALIFY place <= 3

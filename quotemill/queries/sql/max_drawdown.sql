-- uses: usable_prices
WITH troughs AS (
    SELECT ticker, drawdown, peak, CASE WHEN drawdown > 0 THEN price_date END AS trough_date
    FROM (
        SELECT *, max(adj_close_price) OVER (PARTITION BY ticker ORDER BY price_date) AS peak,
            1 - adj_close_price / peak AS drawdown
        FROM usable_prices
    )
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown DESC, price_date) = 1
)
SELECT ticker, drawdown AS max_drawdown,
    max(price_date) FILTER (price_date < trough_date AND adj_close_price = peak) AS peak_date, trough_date,
    min(price_date) FILTER (price_date > trough_date AND adj_close_price >= peak) AS recovery_date
FROM troughs JOIN usable_prices USING (ticker)
GROUP BY ALL

-- uses: numbered_closes
WITH RECURSIVE closes AS MATERIALIZED (FROM numbered_closes), steps AS (
    SELECT ticker, max(price_date) AS price_date, max(n) AS n,
        avg(greatest(change, 0)) AS gain, avg(greatest(-change, 0)) AS loss
    FROM closes WHERE n BETWEEN 2 AND 15 GROUP BY ticker HAVING count(*) = 14
    UNION ALL
    SELECT c.ticker, c.price_date, c.n,
        (13 * gain + greatest(change, 0)) / 14, (13 * loss + greatest(-change, 0)) / 14
    FROM steps s JOIN closes c ON c.ticker = s.ticker AND c.n = s.n + 1
)
SELECT ticker, price_date, if(gain + loss = 0, 50, 100 * gain / (gain + loss)) AS strength FROM steps

-- uses: stage_prices
WITH copies AS (
    SELECT *, coalesce(source_extracted_at::DATE, warehouse_loaded_date) AS extracted_on FROM cleaned_prices
), bars AS (
    SELECT price_date, min(extracted_on) AS first_known,
        min(extracted_on) FILTER (
            (c.open_price, c.high_price, c.low_price, c.close_price, c.volume)
            IS NOT DISTINCT FROM (s.open_price, s.high_price, s.low_price, s.close_price, s.volume)
        ) AS settled
    FROM stage_prices s JOIN copies c USING (ticker, price_date)
    GROUP BY ticker, price_date
), ages AS (
    SELECT CASE WHEN settled - price_date BETWEEN 0 AND 1825 AND isodow(price_date) <= 5
                THEN (settled - price_date)::INT END AS age_days,
        count(*) AS corrected_bars
    FROM bars WHERE settled > first_known GROUP BY ALL
)
SELECT *, sum(corrected_bars) OVER (ORDER BY age_days) / sum(corrected_bars) OVER () AS share_so_far
FROM ages WHERE age_days IS NOT NULL
UNION ALL
SELECT *, NULL FROM ages WHERE age_days IS NULL

-- uses: usable_prices
WITH delivered AS (
    SELECT ticker, price_date, source_extracted_at, source_file_path, max(adj_close_price / close_price) AS factor
    FROM cleaned_prices
    WHERE price_date IN (SELECT date_key FROM dim_date WHERE is_weekday)
        AND COLUMNS('.*_price$') > 0 AND isfinite(COLUMNS('.*_price$')) AND coalesce(volume, 0) >= 0
        AND open_price BETWEEN low_price AND high_price AND close_price BETWEEN low_price AND high_price
    GROUP BY ALL
), steps AS (
    SELECT ticker, price_date, previous_date,
        first(step ORDER BY source_extracted_at DESC NULLS FIRST, source_file_path DESC) AS step
    FROM (
        SELECT *, lag(price_date) OVER w AS previous_date, factor / lag(factor) OVER w AS step
        FROM delivered
        WINDOW w AS (PARTITION BY ticker, source_extracted_at, source_file_path ORDER BY price_date)
    )
    GROUP BY ALL
), bars AS (
    SELECT *, adj_close_price / close_price AS staged, lag(price_date) OVER w AS previous_date,
        staged / lag(adj_close_price / close_price) OVER w AS staged_step
    FROM usable_prices
    WINDOW w AS (PARTITION BY ticker ORDER BY price_date)
), chained AS (
    SELECT *, first(staged) OVER back / coalesce(
        product(coalesce(step, staged_step)) OVER (back ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1
    ) AS factor
    FROM bars LEFT JOIN steps USING (ticker, price_date, previous_date)
    WINDOW back AS (PARTITION BY ticker ORDER BY price_date DESC)
)
SELECT ticker, price_date, open_price * factor AS adj_open_price, high_price * factor AS adj_high_price,
    low_price * factor AS adj_low_price, close_price * factor AS adj_close_price, factor,
    step IS NOT NULL OR previous_date IS NULL AS is_linked
FROM chained

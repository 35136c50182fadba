WITH sized AS (
    SELECT *, max(abs("date"::HUGEINT)) OVER (PARTITION BY file_path, modified_at) AS largest FROM landing_prices
), dated AS (
    SELECT *, CASE WHEN largest >= 100000000000000000 THEN 'ns' WHEN largest >= 100000000000000 THEN 'us'
                   ELSE 'ms' END AS epoch_unit,
        86400000::HUGEINT * CASE epoch_unit WHEN 'ns' THEN 1000000 WHEN 'us' THEN 1000 ELSE 1 END AS per_day,
        ("date" - ("date" % per_day + per_day) % per_day) // per_day AS day_no
    FROM sized
)
SELECT file_path, modified_at,
    CASE WHEN day_no BETWEEN -719162 AND 2932896 THEN DATE '1970-01-01' + day_no::INT END AS trading_date,
    epoch_unit, count(*) AS row_count
FROM dated
GROUP BY ALL

-- uses: dim_company
SELECT ticker, count(*) AS version_count, count(*) FILTER (is_current) AS current_count,
    count(*) FILTER (valid_from < reach) AS overlap_count, count(*) FILTER (valid_from > reach) AS gap_count,
    count(*) FILTER (valid_to::DATE <= valid_from::DATE) AS dayless_count,
    current_count = 1 AND overlap_count = 0 AS passed
FROM (
    SELECT *, max(valid_to) OVER (
        PARTITION BY ticker ORDER BY valid_from, valid_to ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM dim_company
)
GROUP BY ticker

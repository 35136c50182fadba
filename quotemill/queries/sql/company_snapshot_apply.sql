-- uses: company_classification
SELECT h.* REPLACE (
    coalesce(dbt_valid_to, CASE WHEN c.ticker IS NULL THEN TIMESTAMP '2025-07-01 23:00:00' END) AS dbt_valid_to
)
FROM company_snapshot h LEFT JOIN company_classification c ON c.ticker = h.ticker AND c.sector = h.sector
UNION ALL
SELECT ticker, sector,
    md5(ticker || '-2025-07-01 23:00:00-' || (SELECT count(*) FROM company_snapshot h WHERE h.ticker = c.ticker)),
    TIMESTAMP '2025-07-01 23:00:00', TIMESTAMP '2025-07-01 23:00:00', NULL
FROM company_classification c
WHERE NOT EXISTS (FROM company_snapshot h WHERE h.ticker = c.ticker AND h.sector = c.sector AND dbt_valid_to IS NULL)

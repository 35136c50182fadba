-- uses: mapped_sectors, dim_company, company_history_rebuild
WITH stated AS (
    SELECT ticker, 'history' AS source, first(sector ORDER BY valid_from DESC, sector DESC) AS sector
    FROM dim_company WHERE is_current GROUP BY ticker
    UNION ALL
    SELECT ticker, 'feed', sector FROM company_history_rebuild WHERE valid_to IS NULL
), opinions AS (
    FROM stated
    UNION
    SELECT ticker, 'rule', coalesce(m.sector, 'Other') FROM stated LEFT JOIN mapped_sectors m USING (ticker)
)
SELECT ticker, max(sector) FILTER (source = 'rule') AS rule_sector,
    max(sector) FILTER (source = 'history') AS history_sector, max(sector) FILTER (source = 'feed') AS feed_sector,
    CASE WHEN count(named) = 1 OR count(DISTINCT named) < count(named) THEN mode(named) END AS proposed_sector
FROM (SELECT *, nullif(sector, 'Other') AS named FROM opinions)
GROUP BY ticker
HAVING count(DISTINCT sector) > 1

WITH chosen AS (
    SELECT ticker, snapshot_at, sector, true AS present FROM sector_feed WHERE ticker IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, snapshot_at ORDER BY received_at DESC, sector DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT *
    FROM (SELECT DISTINCT ticker, unnest((SELECT list(DISTINCT snapshot_at) FROM sector_feed)) AS snapshot_at
          FROM chosen)
    LEFT JOIN chosen USING (ticker, snapshot_at)
    WINDOW w AS (PARTITION BY ticker ORDER BY snapshot_at)
    QUALIFY present IS DISTINCT FROM lag(present) OVER w OR sector IS DISTINCT FROM lag(sector) OVER w
)
SELECT ticker, (count(present) OVER w)::INT AS version_no, sector, snapshot_at AS valid_from,
    lead(snapshot_at) OVER w AS valid_to,
    lead(if(present, 'changed', 'deleted')) OVER w AS end_reason
FROM changes
WINDOW w AS (PARTITION BY ticker ORDER BY snapshot_at)
QUALIFY present

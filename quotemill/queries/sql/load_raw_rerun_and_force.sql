-- uses: unloaded_landing
WITH taken AS (
    SELECT 1 AS attempt, * FROM unloaded_landing
    UNION ALL SELECT 2, * FROM unloaded_landing WHERE in_bad_file
    UNION ALL SELECT 3, * FROM checked_landing
)
SELECT attempt, count(DISTINCT (file_path, modified_at)) FILTER (file_path IS NOT NULL) AS files_processed,
    count(*) FILTER (NOT in_bad_file) AS rows_loaded_this_run, count(*) FILTER (is_bad) AS errors,
    ((SELECT count(*) FROM raw_prices) + sum(rows_loaded_this_run) OVER (ORDER BY attempt))::BIGINT
        AS total_rows_in_table
FROM (VALUES (1), (2), (3)) attempts(attempt) LEFT JOIN taken USING (attempt)
GROUP BY attempt

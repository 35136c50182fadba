SELECT source_file, modified_at, count(*) AS attempts, min(loaded_at) AS first_attempt, max(loaded_at) AS last_attempt,
    first(first_error ORDER BY loaded_at DESC, first_error DESC NULLS LAST) AS last_error
FROM load_history tried
WHERE NOT EXISTS (
    FROM load_history done
    WHERE done.status = 'LOADED' AND done.source_file = tried.source_file AND done.modified_at >= tried.modified_at
)
GROUP BY source_file, modified_at

SELECT *, (sum(rows_loaded) OVER (ORDER BY load_day))::BIGINT AS total_rows_loaded
FROM (
    SELECT loaded_at::DATE AS load_day, count(*) AS attempts,
        count(*) FILTER (status <> 'LOADED') AS failed_attempts,
        count(DISTINCT source_file) FILTER (status = 'LOADED') AS files_loaded,
        coalesce(sum(rows_loaded) FILTER (status = 'LOADED'), 0)::BIGINT AS rows_loaded,
        coalesce(sum(errors_seen), 0)::BIGINT AS errors,
        count(*) FILTER (status = 'LOADED' AND loaded_at > modified_at + INTERVAL 24 HOUR) AS late_loads
    FROM load_history
    GROUP BY ALL
)

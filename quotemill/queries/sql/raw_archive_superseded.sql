-- uses: stage_prices
SELECT source_file, row_count, coalesce(winners, 0) AS winning_rows, last_load_date,
    if(winners IS NULL AND last_load_date < DATE '2025-06-01', 'archive', 'active') AS tier
FROM (SELECT source_file, count(*) AS row_count, max(load_date) AS last_load_date FROM raw_prices GROUP BY ALL)
LEFT JOIN (SELECT source_file_path AS source_file, count(*) AS winners FROM stage_prices GROUP BY ALL)
    USING (source_file)

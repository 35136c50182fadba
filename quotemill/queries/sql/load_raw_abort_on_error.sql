-- uses: checked_landing
WITH RECURSIVE days AS (
    SELECT modified_at::DATE AS load_day, row_number() OVER (ORDER BY load_day) AS day_no,
        count(DISTINCT (file_path, modified_at)) AS files, count(*) FILTER (is_bad) AS bad, count(*) AS n
    FROM checked_landing
    GROUP BY load_day
), loads AS (
    SELECT day_no, load_day, files, bad, n FROM days WHERE day_no = 1
    UNION ALL
    SELECT d.day_no, d.load_day, d.files + if(l.bad > 0, l.files, 0), d.bad + l.bad, d.n
    FROM loads l JOIN days d ON d.day_no = l.day_no + 1
)
SELECT load_day, if(bad > 0, 'ABORTED', 'LOADED') AS status, files AS files_taken, bad AS bad_rows,
    if(bad > 0, 0, n) AS rows_loaded, (sum(rows_loaded) OVER (ORDER BY load_day))::BIGINT AS total_rows_in_table
FROM loads

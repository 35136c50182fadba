-- uses: checked_landing
SELECT * FROM checked_landing l
WHERE NOT EXISTS (
    FROM load_history h WHERE h.source_file = l.file_path AND h.modified_at = l.modified_at AND h.status = 'LOADED'
)

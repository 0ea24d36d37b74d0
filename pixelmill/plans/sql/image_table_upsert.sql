SELECT file_path, record_no, file_id, label, pixel_sum
FROM records
WHERE is_whole AND label <= 9 AND file_id IN (
    SELECT file_id FROM image_files
    WHERE file_bytes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY written_at DESC, file_id DESC) = 1
)

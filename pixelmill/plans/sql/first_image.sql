SELECT split, file_id, file_path, label, pixels
FROM decoded_records
WHERE split IN ('train', 'test') AND record_no = 0
QUALIFY row_number() OVER (PARTITION BY split ORDER BY file_path, file_id) = 1

SELECT *,
    CASE
        WHEN file_id IN (SELECT file_id FROM image_files WHERE file_bytes IS NULL) THEN 'missing'
        WHEN n_bytes = 0 THEN 'empty'
        WHEN leftover_bytes > 0 THEN 'incomplete'
        WHEN n_bad_labels > 0 THEN 'bad_labels'
        ELSE 'ok'
    END AS status
FROM (
    SELECT file_id,
        coalesce(sum(len(bytes)), 0)::BIGINT AS n_bytes,
        count(*) FILTER (is_whole) AS n_records,
        coalesce(sum(len(bytes)) FILTER (NOT is_whole), 0)::INT AS leftover_bytes,
        count(*) FILTER (is_whole AND label > 9) AS n_bad_labels
    FROM image_files LEFT JOIN records USING (file_id)
    GROUP BY file_id
)

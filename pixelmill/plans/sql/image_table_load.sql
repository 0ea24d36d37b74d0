SELECT file_id,
    CASE WHEN NOT is_whole THEN 'incomplete' WHEN label > 9 THEN 'bad_label' ELSE 'loaded' END
        AS outcome,
    count(*) AS n_records, sum(pixel_sum)::BIGINT AS pixel_sum
FROM records
GROUP BY file_id, outcome

WITH cells AS (
    SELECT row_id, split, unnest(range(64)) AS feature_no, unnest(vector) AS value FROM usable_rows
), train_statistics AS (
    SELECT feature_no, avg(value) AS mean, stddev_samp(value) AS deviation
    FROM cells WHERE split = 'train' GROUP BY feature_no
), scaled AS (
    SELECT row_id, list_prepend(1,
        list(if(deviation > 1e-12, (value - mean) / deviation, 0) ORDER BY feature_no)) AS features
    FROM cells LEFT JOIN train_statistics USING (feature_no)
    GROUP BY row_id
)
SELECT row_id, scaled.features FROM training_rows LEFT JOIN scaled USING (row_id)

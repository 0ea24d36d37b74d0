SELECT feature_no::INT AS feature_no, count(value) AS n, avg(value) AS mean,
    stddev_samp(value) AS deviation, coalesce(stddev_samp(value), 0) <= 1e-12 AS is_constant
FROM range(64) AS numbers(feature_no)
LEFT JOIN (
    SELECT unnest(range(64)) AS feature_no, unnest(vector) AS value
    FROM usable_rows WHERE split = 'train'
) USING (feature_no)
GROUP BY feature_no

SELECT image_id,
    CASE
        WHEN height IS NULL OR width IS NULL OR channels IS NULL OR pixels IS NULL THEN 'missing'
        WHEN least(height, width, channels) < 1 THEN 'bad_size'
        WHEN len(pixels) != height::HUGEINT * width * channels THEN 'bad_length'
        WHEN NOT is_well_formed THEN 'bad_value'
        WHEN (height, width, channels) != (32, 32, 3) THEN 'other_shape'
        ELSE 'ok'
    END AS image_status,
    CASE WHEN label IS NULL THEN 'missing' WHEN label BETWEEN 0 AND 9 THEN 'ok'
        ELSE 'out_of_range' END AS label_status
FROM checked_images

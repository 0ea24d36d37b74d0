WITH
-- Every record of every delivery as a list of unsigned bytes, an incomplete last one included.
records AS NOT MATERIALIZED (
    SELECT *, bytes[1] AS label, len(bytes) = 3073 AS is_whole,
        (list_sum(bytes) - bytes[1])::BIGINT AS pixel_sum
    FROM (
        SELECT file_id, file_path, split, written_at, record_no::INT AS record_no,
            [('0x' || pair)::INT FOR pair IN regexp_extract_all(
                hex(file_bytes[record_no * 3073 + 1:record_no * 3073 + 3073]), '..')] AS bytes
        FROM (
            SELECT *, unnest(range((octet_length(file_bytes) + 3072) // 3073)) AS record_no
            FROM image_files
        )
    )
),
-- Whole records with their pixels in interleaved order.
decoded_records AS NOT MATERIALIZED (
    SELECT *, flatten([[rgb[1], rgb[2], rgb[3]] FOR rgb IN
        list_zip(bytes[2:1025], bytes[1026:2049], bytes[2050:3073])])::FLOAT[] AS pixels
    FROM records
    WHERE is_whole
),
checked_images AS NOT MATERIALIZED (
    SELECT image_id, label, image.*,
        coalesce(least(image.height, image.width, image.channels) > 0
            AND len(image.pixels) = image.height::HUGEINT * image.width * image.channels
            AND len(image.pixels) = len([v FOR v IN image.pixels IF isfinite(v)]),
            false) AS is_well_formed
    FROM labeled_images
),
gray_images AS NOT MATERIALIZED (
    SELECT image_id, label, height, width, channels,
        if(channels = 1, pixels::DOUBLE[], [
            0.299 * pixels[i]::DOUBLE + 0.587 * pixels[i + 1]::DOUBLE
                + 0.114 * pixels[i + 2]::DOUBLE
            FOR i IN range(1, len(pixels), 3)]) AS gray
    FROM checked_images
    WHERE is_well_formed AND channels IN (1, 3)
),
checked_maps AS NOT MATERIALIZED (
    SELECT map_id, image.*,
        coalesce(least(image.height, image.width, image.channels) > 0
            AND len(image.pixels) = image.height::HUGEINT * image.width * image.channels
            AND len(image.pixels) = len([v FOR v IN image.pixels IF isfinite(v)]),
            false) AS is_well_formed
    FROM feature_maps
),
-- The 196 values of each 14x14 window at stride 13, by window row, window column and channel.
windowed_maps AS NOT MATERIALIZED (
    SELECT map_id, down AS height, across AS width, channels, [
        [pixels[((i // channels // across * 13 + j // 14) * width
            + i // channels % across * 13 + j % 14) * channels + i % channels + 1]
        FOR j IN range(196)] FOR i IN range(down * across * channels)] AS windows
    FROM (
        SELECT *, (height - 14) // 13 + 1 AS down, (width - 14) // 13 + 1 AS across
        FROM checked_maps
        WHERE is_well_formed AND height >= 14 AND width >= 14
    )
),
usable_rows AS NOT MATERIALIZED (
    SELECT *, features::DOUBLE[] AS vector
    FROM training_rows
    WHERE len(features) = 64 AND len([v FOR v IN features IF isfinite(v)]) = 64
),
valid_labels AS NOT MATERIALIZED (
    SELECT DISTINCT label_id, row_id, labeled_at, list_position(indicators, 1) - 1 AS label
    FROM label_feed
    WHERE labeled_at IS NOT NULL AND len(indicators) = 10
        AND len([v FOR v IN indicators IF v = 1]) = 1
),
newest_labels AS NOT MATERIALIZED (
    SELECT * FROM valid_labels
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY labeled_at DESC, label_id DESC) = 1
),
-- Each usable row under each stored model, with its scores and its classes from best to worst.
scored_rows AS NOT MATERIALIZED (
    SELECT *, ranking[1] AS prediction
    FROM (
        SELECT *, [(place - 1)::INT FOR place IN list_grade_up([-s FOR s IN scores])] AS ranking
        FROM (
            SELECT * EXCLUDE (model), model.model_name,
                [list_dot_product(vector, weights) FOR weights IN model.by_class] AS scores
            FROM (
                SELECT *, unnest((
                    SELECT list(models) FROM (
                        SELECT model_name, list(weights ORDER BY class_no) AS by_class
                        FROM linear_models GROUP BY model_name) AS models)) AS model
                FROM usable_rows
            )
        )
    )
),
assigned_rows AS NOT MATERIALIZED (
    SELECT *, list_min(distances) AS distance,
        list_position(distances, list_min(distances)) - 1 AS cluster_no
    FROM (
        SELECT *, [list_distance(vector, center) FOR center IN centers] AS distances
        FROM (
            SELECT *, (SELECT list(center ORDER BY cluster_no)
                FROM center_sets WHERE set_name = 'vectors') AS centers
            FROM usable_rows
        )
    )
),
assigned_images AS NOT MATERIALIZED (
    SELECT *, list_min(distances) AS distance,
        list_position(distances, list_min(distances)) - 1 AS cluster_no
    FROM (
        SELECT *, [list_distance(gray, center) FOR center IN centers] AS distances
        FROM (
            SELECT *, (SELECT list(center ORDER BY cluster_no)
                FROM center_sets WHERE set_name = 'pixels') AS centers
            FROM gray_images
            WHERE (height, width, channels) = (32, 32, 3)
        )
    )
)

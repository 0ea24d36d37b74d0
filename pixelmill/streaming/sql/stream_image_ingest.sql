SELECT make_timestamp(epoch_us(written_at))::DATE AS written_day, label, count(*) AS n_images,
    count(DISTINCT file_id) AS n_files, sum(pixel_sum)::BIGINT AS pixel_sum
FROM records
WHERE is_whole AND label <= 9
GROUP BY written_day, label

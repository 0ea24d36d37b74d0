SELECT image_id, split, label
FROM labeled_images
WHERE ('0x' || md5('42:' || image_id)[:8])::BIGINT < 0.2 * 2 ** 32

SELECT image_id, gray AS features
FROM labeled_images LEFT JOIN gray_images USING (image_id)

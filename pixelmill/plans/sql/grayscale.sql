SELECT image_id, height, width, if(gray IS NULL, NULL, 1) AS channels, gray AS pixels
FROM labeled_images LEFT JOIN gray_images USING (image_id)

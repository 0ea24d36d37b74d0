SELECT image_id, image.* FROM labeled_images

SELECT image_id, label FROM labeled_images

SELECT image_id, cluster_no AS prediction FROM assigned_images

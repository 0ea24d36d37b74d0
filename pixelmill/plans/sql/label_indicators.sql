SELECT image_id, label,
    CASE WHEN label BETWEEN 0 AND 9
        THEN [if(class_no = label, 1, -1)::DOUBLE FOR class_no IN range(10)] END AS indicators
FROM labeled_images

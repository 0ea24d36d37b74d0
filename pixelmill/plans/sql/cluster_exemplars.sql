SELECT cluster_no, side,
    row_number() OVER (
        PARTITION BY cluster_no, side ORDER BY if(side = 'nearest', distance, -distance), image_id
    )::INT AS place,
    image_id, label, distance
FROM (SELECT *, unnest(['nearest', 'farthest']) AS side FROM assigned_images)
QUALIFY place <= 5

SELECT map_id, height, width, 2 * depth AS channels, [
    greatest(0, if(i // depth % 2 = 0, 1, -1)
        * pixels[i // (2 * depth) * depth + i % depth + 1] - 0.25)
    FOR i IN range(2 * len(pixels))] AS pixels
FROM (SELECT * RENAME (channels AS depth) FROM checked_maps WHERE is_well_formed)
UNION ALL
SELECT map_id, NULL, NULL, NULL, NULL FROM checked_maps WHERE NOT is_well_formed

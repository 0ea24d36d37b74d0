SELECT map_id, height, width, channels, [list_max(cells) FOR cells IN windows] AS pixels
FROM windowed_maps

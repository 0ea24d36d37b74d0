SELECT map_id, height, width, channels,
    [list_sum([v * v FOR v IN cells]) FOR cells IN windows] AS pixels
FROM windowed_maps

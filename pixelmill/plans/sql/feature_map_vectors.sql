SELECT map_id, len(features)::INT AS n_features, features
FROM (
    SELECT DISTINCT map_id, flatten([
        positive[i + 1:i + channels] || negative[i + 1:i + channels]
        FOR i IN range(0, len(positive), channels)]) AS features
    FROM (
        SELECT map_id, channels,
            [list_sum([greatest(0, v - 0.25) FOR v IN cells]) FOR cells IN windows] AS positive,
            [list_sum([greatest(0, -v - 0.25) FOR v IN cells]) FOR cells IN windows] AS negative
        FROM windowed_maps
    )
)

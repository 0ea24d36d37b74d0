SELECT label_id, positions,
    CASE WHEN positions IS NOT NULL
        THEN coalesce(array_to_string([' ' || place FOR place IN positions], ''), '') END AS line
FROM (
    SELECT label_id,
        [place::INT FOR place IN range(1, len(indicators) + 1) IF indicators[place] = 1]
            AS positions
    FROM label_feed
)

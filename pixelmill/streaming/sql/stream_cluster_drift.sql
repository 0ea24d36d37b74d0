WITH means AS (
    SELECT cluster_no, any_value(n) AS n, list(mean ORDER BY feature_no) AS member_mean
    FROM (
        SELECT cluster_no, feature_no, count(*) AS n, avg(value) AS mean
        FROM (
            SELECT cluster_no, unnest(range(64)) AS feature_no, unnest(vector) AS value
            FROM assigned_rows
        )
        GROUP BY cluster_no, feature_no
    )
    GROUP BY cluster_no
)
SELECT cluster_no, coalesce(n, 0) AS n, member_mean, list_distance(member_mean, center) AS drift
FROM center_sets LEFT JOIN means USING (cluster_no)
WHERE set_name = 'vectors'

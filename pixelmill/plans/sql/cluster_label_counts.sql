SELECT cluster_no, label, n, n / sum(n) OVER (PARTITION BY cluster_no) AS share,
    row_number() OVER (PARTITION BY cluster_no ORDER BY n DESC, label) = 1 AS is_majority
FROM (
    SELECT cluster_no, label, count(*) AS n
    FROM assigned_rows
    WHERE label BETWEEN 0 AND 9
    GROUP BY cluster_no, label
)

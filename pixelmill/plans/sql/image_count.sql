SELECT split, label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM records
WHERE is_whole
GROUP BY split, label

WITH sums AS (
    SELECT model_name, cluster_no, place, count(*) AS n_new, sum(x) AS total
    FROM (
        SELECT model_name, cluster_no, unnest(image) AS x, unnest(range(784)) AS place
        FROM assigned_rows
        WHERE split = 'train'
    )
    GROUP BY ALL
),
stored AS (
    SELECT model_name, cluster_no, n_seen AS n_old, unnest(center) AS x, unnest(range(784)) AS place
    FROM cluster_centers
)
SELECT model_name, cluster_no,
       coalesce(max(sums.n_new), 0) AS n_new,
       max(n_old) + coalesce(max(sums.n_new), 0) AS n_seen,
       list(coalesce((n_old * x + total) / (n_old + sums.n_new), x) ORDER BY place) AS center
FROM stored
LEFT JOIN sums USING (model_name, cluster_no, place)
GROUP BY model_name, cluster_no

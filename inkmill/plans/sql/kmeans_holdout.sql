WITH assigned AS (
    SELECT sample_id, split, label,
           first(cluster_no ORDER BY list_distance(features, center), cluster_no) AS cluster_no
    FROM byte_samples, cluster_centers
    WHERE model_name = 'wide'
    GROUP BY ALL
),
names AS (
    SELECT cluster_no, label AS prediction
    FROM assigned
    WHERE split = 'train' AND label IS NOT NULL
    GROUP BY cluster_no, label
    QUALIFY row_number() OVER (PARTITION BY cluster_no ORDER BY count(*) DESC, label) = 1
)
SELECT sample_id, label, cluster_no, prediction
FROM assigned
LEFT JOIN names USING (cluster_no)
WHERE split = 'test'

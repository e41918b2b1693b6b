WITH clusters AS (
    SELECT model_name, cluster_no, count(row_id) AS n_rows, coalesce(sum(sq_distance), 0) AS inertia
    FROM cluster_centers
    LEFT JOIN assigned_rows USING (model_name, cluster_no)
    GROUP BY ALL
)
SELECT *, sum(inertia) OVER (PARTITION BY model_name) AS model_inertia
FROM clusters

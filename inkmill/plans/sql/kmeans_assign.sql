SELECT row_id, cluster_no, sq_distance
FROM assigned_rows
WHERE model_name = 'live'

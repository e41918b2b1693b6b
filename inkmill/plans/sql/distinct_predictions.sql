SELECT run_id, batch_id,
       list_sort(list_distinct(list(prediction))) AS predicted_labels,
       count(DISTINCT prediction)::INT AS n_predicted_labels,
       count(DISTINCT cluster_no)::INT AS n_occupied_clusters
FROM prediction_log
GROUP BY ALL

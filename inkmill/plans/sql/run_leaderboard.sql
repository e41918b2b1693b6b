WITH names AS (
    SELECT run_id, batch_id, cluster_no, label AS majority_label
    FROM entries
    WHERE label IS NOT NULL
    GROUP BY run_id, batch_id, cluster_no, label
    QUALIFY row_number() OVER (
        PARTITION BY run_id, batch_id, cluster_no ORDER BY count(*) DESC, label
    ) = 1
),
marked AS (
    SELECT run_id,
           label = CASE WHEN model_kind = 'kmeans' THEN majority_label ELSE prediction END
               AS is_right
    FROM entries
    JOIN trainer_runs USING (run_id)
    LEFT JOIN names USING (run_id, batch_id, cluster_no)
),
totals AS (
    SELECT run_id, count(is_right) AS n_rows, avg(is_right::INT) AS accuracy
    FROM marked
    GROUP BY ALL
)
SELECT run_id, model_kind, model_params.loss, model_params.n_estimators, model_params.max_depth,
       model_params.n_clusters, coalesce(n_rows, 0) AS n_rows, accuracy,
       CASE WHEN accuracy IS NOT NULL
            THEN rank() OVER (PARTITION BY model_kind ORDER BY accuracy DESC NULLS LAST)
       END::INT AS kind_rank
FROM trainer_runs
LEFT JOIN totals USING (run_id)

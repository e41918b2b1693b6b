WITH cells AS (
    SELECT coalesce(model_kind, 'unknown') AS model_kind, label, prediction, count(*) AS n_rows
    FROM scored_entries
    LEFT JOIN trainer_runs USING (run_id)
    GROUP BY ALL
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY model_kind, label) AS label_share
FROM cells

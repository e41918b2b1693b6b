WITH voted AS (
    SELECT *, count(label) OVER (PARTITION BY run_id, cluster_no, label) AS votes
    FROM entries
    WHERE cluster_no IS NOT NULL
)
SELECT entry_id, run_id, cluster_no, label,
       first(label) OVER (PARTITION BY run_id, cluster_no ORDER BY votes DESC, label)
           AS predicted_label
FROM voted

WITH votes AS (
    SELECT run_id, batch_id, cluster_no, label, count(*) AS n
    FROM entries
    WHERE cluster_no IS NOT NULL AND label IS NOT NULL
    GROUP BY ALL
)
SELECT run_id, batch_id, cluster_no,
       first(label ORDER BY n DESC, label) AS majority_label,
       sum(n)::BIGINT AS n_rows,
       max(n) AS n_majority
FROM votes
GROUP BY ALL

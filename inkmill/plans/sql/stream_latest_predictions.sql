SELECT run_id, sample_id, batch_id, label, prediction,
       count(*) OVER (PARTITION BY run_id, sample_id) AS n_scorings
FROM entries
WHERE sample_id IS NOT NULL AND prediction IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, sample_id ORDER BY batch_id DESC, entry_id DESC) = 1

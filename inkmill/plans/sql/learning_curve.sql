WITH batches AS (
    SELECT run_id, batch_id, count(*) AS n_rows, count(*) FILTER (label = prediction) AS n_right
    FROM scored_entries
    GROUP BY ALL
)
SELECT run_id, batch_id,
       row_number() OVER so_far AS step_no,
       n_right / n_rows AS accuracy,
       (sum(n_rows) OVER so_far)::BIGINT AS rows_so_far,
       sum(n_right) OVER so_far / sum(n_rows) OVER so_far AS accuracy_so_far,
       sum(n_right) OVER recent / sum(n_rows) OVER recent AS recent_accuracy
FROM batches
WINDOW so_far AS (PARTITION BY run_id ORDER BY batch_id),
       recent AS (PARTITION BY run_id ORDER BY batch_id ROWS 4 PRECEDING)

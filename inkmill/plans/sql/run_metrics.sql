WITH per_class AS (
    SELECT run_id, digit,
           count(*) AS n_rows,
           avg((label = prediction)::INT) AS accuracy,
           coalesce(avg((label = digit)::INT) FILTER (prediction = digit), 0) AS class_precision,
           coalesce(avg((prediction = digit)::INT) FILTER (label = digit), 0) AS class_recall
    FROM (SELECT *, unnest(range(10)) AS digit FROM scored_entries)
    GROUP BY ALL
),
batches AS (SELECT run_id, count(DISTINCT batch_id) AS n_batches FROM scored_entries GROUP BY ALL)
SELECT run_id, n_batches, n_rows, any_value(accuracy) AS accuracy,
       avg(class_precision) AS macro_precision,
       avg(class_recall) AS macro_recall,
       2 * macro_precision * macro_recall / nullif(macro_precision + macro_recall, 0) AS f1
FROM per_class
JOIN batches USING (run_id)
GROUP BY run_id, n_batches, n_rows

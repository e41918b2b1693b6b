WITH counts AS (
    SELECT run_id, class_no,
           count(*) FILTER (label = class_no) AS n_actual,
           count(*) FILTER (prediction = class_no) AS n_predicted,
           count(*) FILTER (label = class_no AND prediction = class_no) AS n_right
    FROM (SELECT *, unnest(range(10))::INT AS class_no FROM scored_entries)
    GROUP BY ALL
),
mistakes AS (
    SELECT run_id, label AS class_no, prediction AS mistaken_for
    FROM scored_entries
    WHERE label != prediction
    GROUP BY run_id, label, prediction
    QUALIFY row_number() OVER (PARTITION BY run_id, label ORDER BY count(*) DESC, prediction) = 1
)
SELECT counts.*,
       coalesce(n_right / nullif(n_predicted, 0), 0) AS class_precision,
       coalesce(n_right / nullif(n_actual, 0), 0) AS class_recall,
       mistaken_for
FROM counts
LEFT JOIN mistakes USING (run_id, class_no)

WITH voted AS (
    SELECT * EXCLUDE (image),
           count(*) OVER (PARTITION BY model_name, split, cluster_no, label) AS votes
    FROM assigned_rows
    WHERE label IS NOT NULL
),
named AS (
    SELECT *, first(label) OVER (
        PARTITION BY model_name, split, cluster_no ORDER BY votes DESC, label
    ) AS prediction
    FROM voted
),
per_class AS (
    SELECT model_name, split, digit,
           count(*) AS n_rows,
           sum(sq_distance) AS loss,
           avg((label = prediction)::INT) AS accuracy,
           coalesce(avg((label = digit)::INT) FILTER (prediction = digit), 0) AS class_precision,
           coalesce(avg((prediction = digit)::INT) FILTER (label = digit), 0) AS class_recall,
           coalesce(avg((label = digit)::INT) FILTER (cluster_no = digit), 0) AS cluster_precision,
           coalesce(avg((cluster_no = digit)::INT) FILTER (label = digit), 0) AS cluster_recall
    FROM (SELECT *, unnest(range(10)) AS digit FROM named)
    GROUP BY ALL
)
SELECT model_name, split, n_rows, any_value(loss) AS loss, any_value(accuracy) AS accuracy,
       avg(class_precision) AS macro_precision,
       avg(class_recall) AS macro_recall,
       2 * macro_precision * macro_recall / nullif(macro_precision + macro_recall, 0) AS f1,
       avg(cluster_precision) AS raw_precision,
       avg(cluster_recall) AS raw_recall,
       2 * raw_precision * raw_recall / nullif(raw_precision + raw_recall, 0) AS raw_f1
FROM per_class
GROUP BY model_name, split, n_rows

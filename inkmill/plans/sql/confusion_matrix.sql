WITH classes AS (SELECT DISTINCT run_id, unnest([label, prediction]) AS seen FROM scored_entries),
cells AS (
    SELECT run_id, down.seen AS label, across.seen AS prediction
    FROM classes AS down
    JOIN classes AS across USING (run_id)
)
SELECT run_id, label, prediction, count(entry_id) AS n_rows
FROM cells
LEFT JOIN scored_entries USING (run_id, label, prediction)
GROUP BY ALL

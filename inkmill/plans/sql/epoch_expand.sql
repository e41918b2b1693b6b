WITH numbered AS (
    SELECT sample_id, label,
           row_number() OVER (ORDER BY sample_id) - 1 AS ordinal,
           count(*) OVER () // 32 AS n_batches
    FROM digit_samples
    WHERE split = 'train'
)
SELECT epoch, epoch * n_batches + ordinal // 32 AS batch_no, (ordinal % 32)::INT AS slot,
       sample_id, label
FROM (SELECT *, unnest([0, 1, 2]) AS epoch FROM numbered)
WHERE ordinal // 32 < n_batches

WITH numbered AS (
    SELECT sample_id, side,
           row_number() OVER (PARTITION BY side ORDER BY sample_id) - 1 AS ordinal
    FROM (SELECT *, if(split = 'train', 'train', 'test') AS side FROM digit_samples)
)
SELECT sample_id, side AS split, ordinal, ordinal // 32 AS batch_no, (ordinal % 32)::INT AS slot,
       count(*) OVER (PARTITION BY side, ordinal // 32) = 32 AS sent
FROM numbered

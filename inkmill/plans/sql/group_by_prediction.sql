WITH voted AS (
    SELECT *, count(*) OVER (PARTITION BY cluster_no, label) AS votes
    FROM assigned_rows
    WHERE model_name = 'live' AND label IS NOT NULL
),
named AS (
    SELECT *, first(label) OVER (PARTITION BY cluster_no ORDER BY votes DESC, label) AS prediction
    FROM voted
)
SELECT prediction,
       row_number() OVER (PARTITION BY prediction ORDER BY row_id) - 1 AS ordinal,
       row_id,
       list_transform(image, lambda x: trunc((x * 0.3081::DOUBLE + 0.1307::DOUBLE) * 255)::INT)
           AS pixels
FROM named

WITH records AS (
    SELECT split, sample_id, ordinal,
           '"' || ordinal % 16 || '": {' || array_to_string(
               list_transform(bytes, lambda b, i: '"feature-' || i - 1 || '": ' || b), ', '
           ) || ', "label": ' || label || '}' AS record
    FROM numbered_samples
),
lines AS (
    SELECT split, ordinal // 16 AS batch_no, min(sample_id) AS first_sample_id,
           '{' || string_agg(record, ', ' ORDER BY ordinal) || '}' AS line
    FROM records
    GROUP BY ALL
    HAVING count(*) = 16
)
SELECT split, batch_no, first_sample_id, strlen(line) AS line_bytes, sha256(line) AS line_sha256
FROM lines

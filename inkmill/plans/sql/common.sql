WITH byte_samples AS (
    SELECT sample_id, label,
           CASE WHEN split = 'train' THEN 'train' ELSE 'test' END AS split,
           list_transform(pixels, lambda p: (p % 256 + 256) % 256) AS bytes,
           list_transform(bytes, lambda b: (b / 255 - 0.1307::DOUBLE) / 0.3081::DOUBLE) AS features
    FROM digit_samples
    WHERE len(pixels) = 784 AND list_count(pixels) = 784
),
numbered_samples AS (
    SELECT *, row_number() OVER (PARTITION BY split ORDER BY sample_id) - 1 AS ordinal
    FROM byte_samples
    WHERE label IS NOT NULL
),
sound_rows AS (
    SELECT row_id, label, image, CASE WHEN split = 'train' THEN 'train' ELSE 'test' END AS split
    FROM training_rows
    WHERE len(image) = 784 AND len(list_filter(image, lambda x: isfinite(x))) = 784
),
assigned_rows AS (
    SELECT sound_rows.*, model_name, best.cluster_no, best.sq_distance
    FROM (
        SELECT row_id, model_name,
               min({sq_distance: list_distance(image, center) ** 2, cluster_no: cluster_no}) AS best
        FROM sound_rows, cluster_centers
        GROUP BY ALL
    )
    JOIN sound_rows USING (row_id)
),
entries AS (SELECT DISTINCT * FROM prediction_log),
scored_entries AS (SELECT * FROM entries WHERE label IS NOT NULL AND prediction IS NOT NULL)

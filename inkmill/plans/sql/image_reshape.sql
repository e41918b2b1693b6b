SELECT sample_id,
       len(pixels)::INT AS n_values,
       coalesce(n_values = 784, false) AS shape_ok,
       CASE WHEN shape_ok THEN list_transform(range(28), lambda r: pixels[28 * r + 1:28 * r + 28])
       END AS grid
FROM digit_samples

SELECT split,
       count(*) // 784 AS n_images,
       avg(pixel / 255) AS pixel_mean,
       stddev_pop(pixel / 255) AS pixel_std
FROM (SELECT split, unnest(bytes) AS pixel FROM byte_samples)
GROUP BY split

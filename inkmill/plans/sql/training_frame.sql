SELECT sample_id, features AS image, label
FROM byte_samples
WHERE split = 'train' AND label IS NOT NULL

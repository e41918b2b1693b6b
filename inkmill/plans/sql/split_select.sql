SELECT sample_id, split AS given_split, pixels, label
FROM digit_samples
WHERE split IS DISTINCT FROM 'train'

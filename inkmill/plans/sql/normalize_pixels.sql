SELECT sample_id, features, digit_samples.label
FROM digit_samples
LEFT JOIN byte_samples USING (sample_id)

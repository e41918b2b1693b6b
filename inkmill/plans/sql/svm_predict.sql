SELECT sample_id, label, class_no AS prediction,
       list_dot_product(features, weights) + intercept AS margin
FROM byte_samples, linear_models
WHERE model_name = 'live'
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY margin DESC, class_no) = 1

WITH levels AS (SELECT * FROM @staged_model_levels WHERE window_name = 'model' AND eligible)
SELECT variable, '' AS modality, lower_bound, upper_bound, median_value FROM @fitted_bounds
UNION ALL BY NAME
SELECT * FROM @encoding

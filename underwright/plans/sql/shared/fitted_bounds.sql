-- The bounds and medians that the preprocessor learns on the modelling window.
WITH numbers AS (SELECT *, 0 AS batch FROM @staged_model_numbers WHERE window_name = 'model'),
quartiles AS (
    SELECT variable, quantile_cont(clean, 0.25) AS q1, median(clean) AS median_value, quantile_cont(clean, 0.75) AS q3
    FROM @cleaned WHERE eligible GROUP BY variable
)
SELECT
    variable, median_value,
    if(isfinite(q3 - q1), q1 - 2 * (q3 - q1), NULL) AS lower_bound,
    if(isfinite(q3 - q1), q3 + 2 * (q3 - q1), NULL) AS upper_bound
FROM quartiles

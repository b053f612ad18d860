WITH numbers AS (SELECT *, window_name AS batch FROM @staged_model_numbers),
cells AS (
    SELECT id AS stage_id, variable, if(clean IS NULL, NULL, least(greatest(clean, lower_bound), upper_bound)) AS final
    FROM @cleaned JOIN @fitted_bounds USING (variable)
),
levels AS (SELECT * FROM @staged_model_levels WHERE window_name = 'model' AND eligible)
SELECT *
FROM (SELECT stage_id, window_name, bp FROM @staged WHERE eligible AND window_name IS NOT NULL)
JOIN @wide_numbers USING (stage_id)
JOIN @staged_indicators USING (stage_id)

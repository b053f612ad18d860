WITH prepared AS (
    SELECT id, variable, CASE
        WHEN @is_implausible THEN if(variable = 'ancien_prof_tit', 999999, fill_value)
        WHEN x IS NULL AND @is_filled THEN fill_value
        ELSE x
    END AS clean
    FROM @staged_model_numbers JOIN model_inputs ON feature = variable AND model_version = '1.0.0'
    WHERE eligible
    UNION ALL BY NAME
    SELECT id, variable, modality FROM @staged_model_levels WHERE eligible
)
SELECT id AS stage_id, score, prediction FROM @prepared_scores

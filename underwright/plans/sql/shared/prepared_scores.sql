-- Scores and decisions for prepared(id, variable, clean, modality), by the stored inputs of the production model.
WITH vectors AS (
    SELECT id, list(CASE
        WHEN modality IS NOT NULL THEN list_contains(levels, modality)::DOUBLE
        WHEN clean IS NOT NULL THEN least(greatest(clean, lower_bound), upper_bound)
    END ORDER BY list_position(@feature_names, feature)) AS v
    FROM prepared JOIN model_inputs ON variable = source_column AND model_version = '1.0.0'
    GROUP BY id
)
SELECT id, score, (score >= 0.915)::INT AS prediction FROM @production_scores

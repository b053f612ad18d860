-- The indicators of each staged row under the encoding of levels(variable, modality).
SELECT id AS stage_id, coalesce(list(indicator ORDER BY place) FILTER (indicator IS NOT NULL), []) AS indicators
FROM @staged_model_levels LEFT JOIN @encoding USING (variable, modality)
GROUP BY id

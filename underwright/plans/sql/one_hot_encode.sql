WITH levels AS (
    SELECT app_id, variable, coalesce(raw, 'Missing') AS modality
    FROM applications UNPIVOT INCLUDE NULLS (raw FOR variable IN (mclfchab1, mclfcsitfam, mdprcprodcom))
),
encoding AS @encoding
SELECT
    app_id,
    max(encoded_as) FILTER (variable = 'mclfchab1') AS mclfchab1,
    max(encoded_as) FILTER (variable = 'mclfcsitfam') AS mclfcsitfam,
    max(encoded_as) FILTER (variable = 'mdprcprodcom') AS mdprcprodcom,
    coalesce(list(indicator ORDER BY variable) FILTER (indicator IS NOT NULL), []) AS indicators,
    (SELECT count(DISTINCT indicator) FROM encoding) AS n_indicators
FROM levels JOIN encoding USING (variable, modality)
GROUP BY app_id

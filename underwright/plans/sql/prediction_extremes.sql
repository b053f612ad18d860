WITH scores AS @reference_scores
SELECT
    kind, id AS row_id, score AS proba, (score >= 0.5)::INT AS prediction, bp,
    if(prediction = 1, 'Bon Payeur', 'Mauvais Payeur') AS prediction_label,
    if(bp = 1, 'Bon Payeur', 'Mauvais Payeur') AS bp_label
FROM (
    (SELECT 'proba_min' AS kind, * FROM scores ORDER BY score, id LIMIT 1)
    UNION ALL
    (SELECT 'proba_max', * FROM scores ORDER BY score DESC, id LIMIT 1)
)

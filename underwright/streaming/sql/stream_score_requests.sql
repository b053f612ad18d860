SELECT
    request_id, coalesce(record_no, -1) AS record_no, status = 'ok' AS is_valid, score AS y_proba,
    (score >= 0.915)::INT AS y_pred
FROM @requests LEFT JOIN @record_scores USING (request_id)

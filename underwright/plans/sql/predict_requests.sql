SELECT request_id, record_no, score AS y_proba, (score >= 0.915)::INT AS y_pred, 0.915::DOUBLE AS threshold
FROM @record_scores

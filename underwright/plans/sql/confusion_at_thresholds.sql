SELECT
    model_version, threshold,
    count(*) FILTER (score >= threshold AND bp = 1) AS tp, count(*) FILTER (score >= threshold AND bp = 0) AS fp,
    count(*) FILTER (score < threshold AND bp = 0) AS tn, count(*) FILTER (score < threshold AND bp = 1) AS fn,
    tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
    tp / greatest(tp + fp, 1) AS precision_good,
    (sensitivity + specificity) / 2 AS auc_at_threshold, 2 * auc_at_threshold - 1 AS gini_at_threshold
FROM @logged_outcomes, (VALUES (0.5::DOUBLE), (0.915::DOUBLE)) AS thresholds(threshold)
GROUP BY model_version, threshold

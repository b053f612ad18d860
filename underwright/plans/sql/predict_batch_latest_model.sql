WITH latest AS (
    SELECT model_version, coalesce(TRY((meta_json ->> 'threshold')::DOUBLE), 0.5) AS threshold
    FROM model_versions WHERE list_contains(files, 'model') ORDER BY model_version DESC LIMIT 1
),
accepted AS (
    SELECT request_id, record_no, v
    FROM @record_vectors
    QUALIFY bool_and(list_bool_and([CASE json_type(record, name)
        WHEN 'VARCHAR' THEN regexp_full_match(record ->> name, '-?[0-9]+(\.[0-9]+)?')
        ELSE coalesce(json_type(record, name) IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'), false)
    END FOR name IN @feature_names])) OVER (PARTITION BY request_id)
)
SELECT
    request_id, record_no, model_version, threshold, 1 / (1 + exp(-sum(@leaf_value))) AS probability_good_payer,
    (probability_good_payer >= threshold)::INT AS prediction
FROM accepted, latest JOIN @trees USING (model_version)
GROUP BY request_id, record_no, model_version, threshold

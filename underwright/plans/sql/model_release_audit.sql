SELECT
    model_version,
    TRY((metrics_json ->> 'auc')::DOUBLE) AS auc, TRY((metrics_json ->> 'gini')::DOUBLE) AS gini,
    TRY((metrics_json ->> 'psi')::DOUBLE) AS psi, coalesce(trees, 0) AS n_trees,
    list_has_all(files, ['model', 'preprocessor', 'metrics', 'schema', 'reference']) AS files_ok,
    coalesce(list_has_all(TRY(json_keys(schema_json, '$.dtypes')), @feature_names), false) AS schema_ok,
    coalesce(auc >= 0.70 AND gini >= 0.30 AND psi >= 0 AND psi < 0.2, false) AS metrics_ok,
    files_ok AND schema_ok AND metrics_ok AND n_trees > 0 AS releasable,
    rank() OVER (ORDER BY model_version DESC) = 1 AS last_by_text,
    rank() OVER (ORDER BY string_split(model_version, '.')::BIGINT[] DESC) = 1 AS last_by_number
FROM model_versions
LEFT JOIN (SELECT model_version, count(*) AS trees FROM model_trees GROUP BY ALL) USING (model_version)

WITH scored AS (SELECT *, model_version AS grp FROM @logged_outcomes),
models AS (SELECT *, max(gini) FILTER (grp = '0.7.0') OVER () AS benchmark FROM @auc)
SELECT
    grp AS model_version, n_scored, n_bad, auc, gini,
    100 * (gini - benchmark) / nullif(benchmark, 0) AS improvement_pct,
    row_number() OVER (ORDER BY gini DESC, grp) AS gini_rank
FROM models

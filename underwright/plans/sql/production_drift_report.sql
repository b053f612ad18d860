WITH series AS (
    SELECT unnest(@feature_names || ['score']) AS variable, nullif(unnest(v || [score]), 'nan') AS x, 10 AS q
    FROM @reference_scores
),
live AS (
    SELECT date_trunc('month', sent_at)::DATE AS period, unnest(@feature_names || ['score']) AS variable,
        unnest(v || [score]) AS x
    FROM @record_scores WHERE sent_at IS NOT NULL
),
limits AS (SELECT variable, if(list_contains(@feature_names[9:], variable), [0.5], cuts) AS cuts FROM @quantile_cuts),
expected AS (SELECT variable, @bin AS bin FROM series LEFT JOIN limits USING (variable)),
actual AS (SELECT period, variable, @bin AS bin FROM live LEFT JOIN limits USING (variable))
SELECT period AS sent_month, variable, n_actual AS n_records, psi, psi >= 0.2 AS drifted FROM @psi

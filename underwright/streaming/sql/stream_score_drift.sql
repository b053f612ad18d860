WITH series AS (SELECT 'score' AS variable, score AS x, 10 AS q FROM @reference_scores),
live AS (SELECT date_trunc('week', sent_at)::DATE AS period, score AS x FROM @record_scores WHERE sent_at IS NOT NULL),
limits AS @quantile_cuts,
expected AS (SELECT variable, @bin AS bin FROM series JOIN limits USING (variable)),
actual AS (SELECT period, variable, @bin AS bin FROM live, limits)
SELECT period AS week_start, n_actual AS n_records, psi, psi >= 0.2 AS alert FROM @psi

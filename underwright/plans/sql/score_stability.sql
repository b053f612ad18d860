WITH entries AS (
    SELECT model_version AS variable, scored_at, if(NOT isnan(score), least(greatest(score, 0), 1), NULL) AS x
    FROM (SELECT DISTINCT * FROM score_log)
    WHERE strftime(scored_at, '%Y-%m') BETWEEN '2014-05' AND '2016-08'
),
series AS (
    SELECT *, least(greatest(count(DISTINCT x) OVER (PARTITION BY variable), 2), 10) AS q
    FROM entries WHERE year(scored_at) < 2016
),
binned AS (SELECT *, @bin AS bin FROM entries JOIN @quantile_cuts USING (variable)),
expected AS (SELECT * FROM binned WHERE year(scored_at) < 2016),
actual AS (SELECT *, 0 AS period FROM binned WHERE year(scored_at) = 2016)
SELECT variable AS model_version, n_expected, n_actual, n_bins, psi
FROM @psi
JOIN (SELECT variable, count(*) AS n_expected, max(len(cuts)) + 1 AS n_bins FROM expected GROUP BY ALL) USING (variable)
WHERE variable IN (SELECT variable FROM actual WHERE x IS NOT NULL)

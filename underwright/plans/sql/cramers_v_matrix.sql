WITH levels AS (
    SELECT stage_id, variable, coalesce(modality, 'nan') AS level
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_features)
    UNPIVOT INCLUDE NULLS (modality FOR variable
        IN (bp, csp_tit, flag_finance, fraudeur, mclfchab1, mclfcsitfam, mdprcprodcom))
),
margins AS (SELECT variable, level, count(*) AS total FROM levels GROUP BY ALL),
seen AS (
    SELECT a.variable AS variable_1, b.variable AS variable_2, a.level AS level_1, b.level AS level_2,
        count(*) AS observed
    FROM levels AS a JOIN levels AS b ON a.stage_id = b.stage_id AND a.variable < b.variable
    GROUP BY ALL
),
cells AS (
    SELECT
        a.variable AS variable_1, b.variable AS variable_2, a.level AS level_1, b.level AS level_2,
        n, a.total * b.total / n AS expected
    FROM margins AS a JOIN margins AS b ON a.variable < b.variable, (SELECT count(*) AS n FROM staged_features)
),
tables AS (
    SELECT
        variable_1, variable_2, n, count(DISTINCT level_1) AS r, count(DISTINCT level_2) AS k,
        if(r = 2 AND k = 2,
            sum(pow(greatest(abs(coalesce(observed, 0) - expected) - 0.5, 0), 2) / expected),
            sum(pow(coalesce(observed, 0) - expected, 2) / expected)) AS chi2,
        least(r - pow(r - 1, 2) / nullif(n - 1, 0), k - pow(k - 1, 2) / nullif(n - 1, 0)) - 1 AS freedom
    FROM cells LEFT JOIN seen USING (variable_1, variable_2, level_1, level_2)
    GROUP BY variable_1, variable_2, n
)
SELECT
    variable_1, variable_2, r AS levels_1, k AS levels_2, chi2,
    CASE WHEN freedom > 0 THEN sqrt(greatest(chi2 / n - (r - 1) * (k - 1) / (n - 1), 0) / freedom) END AS cramers_v
FROM tables

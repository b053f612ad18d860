WITH quartiles AS (
    SELECT variable, [if(isfinite(q), q, NULL) FOR q IN quantile_cont(x, [0.25, 0.5, 0.75])] AS qs
    FROM @staged_numbers GROUP BY variable
),
bounds AS (
    SELECT
        variable, qs[1] AS q1, qs[2] AS median_value, qs[3] AS q3, q3 - q1 AS iqr,
        q1 - 2 * iqr AS lower_bound, q3 + 2 * iqr AS upper_bound
    FROM quartiles
),
counts AS (
    SELECT variable, count(*) FILTER (x < lower_bound OR x > upper_bound) AS n_outliers,
        100 * n_outliers / count(*) AS pct_outliers
    FROM @staged_numbers JOIN bounds USING (variable) GROUP BY variable
)
SELECT *, row_number() OVER (ORDER BY n_outliers DESC, variable) AS outlier_rank
FROM bounds JOIN counts USING (variable)

WITH numbers AS (SELECT * FROM @staged_model_numbers WHERE eligible),
series AS (SELECT *, 10 AS q FROM numbers WHERE window_name = 'model'),
binned AS (
    SELECT gen_demande, window_name, variable, @bin::VARCHAR AS bin
    FROM numbers LEFT JOIN @quantile_cuts USING (variable)
    UNION ALL
    SELECT gen_demande, window_name, variable, modality FROM @staged_model_levels WHERE eligible
),
expected AS (SELECT variable, bin FROM binned WHERE window_name = 'model'),
actual AS (SELECT gen_demande AS period, variable, bin FROM binned WHERE year(gen_demande) >= 2016)
SELECT period AS gen_demande, variable, n_actual, psi FROM @psi WHERE EXISTS (FROM expected)

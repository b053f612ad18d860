WITH outcomes AS (
    SELECT * FROM @staged_levels WHERE variable IN ('csp_tit', 'mclfchab1') AND weight > 0 AND NOT isnan(weight)
)
SELECT * EXCLUDE (freq_good, freq_bad) FROM @marginal

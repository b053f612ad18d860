-- Whether the value x of a variable breaks its plausibility rule.
coalesce(CASE variable
    WHEN 'age_tit' THEN x < 18 OR x > 85
    WHEN 'zcom_sr_cl_mimpots' THEN x > 10000
    WHEN 'mrev_tit' THEN x > 100000
    WHEN 'ancien_prof_tit' THEN x > 55
    WHEN 'dma' THEN x > 3000
END, false)

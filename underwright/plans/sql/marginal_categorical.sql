WITH outcomes AS (SELECT variable, modality, bp, 1 AS weight FROM @staged_levels),
modalities AS @marginal
SELECT variable, false AS is_total, * EXCLUDE (variable) FROM modalities
UNION ALL
SELECT
    variable, true, 'TOTAL', sum(nb_applicants), sum(nb_good), sum(nb_bad), sum(freq_good), sum(freq_bad),
    sum(freq_total), sum(nb_bad) / sum(nb_applicants), NULL, NULL, sum(iv)
FROM modalities
GROUP BY variable

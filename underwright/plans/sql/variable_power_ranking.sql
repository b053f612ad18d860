WITH series AS (
    SELECT *, 10 AS q FROM @staged_numbers
    WHERE eligible AND variable NOT IN ('ancbanc_tit', 'ratio_ress_rav', 'rav_rev', 'tx_edt', 'nb_enf')
),
outcomes AS (
    SELECT variable, @bin::VARCHAR AS modality, bp, 1 AS weight FROM series LEFT JOIN @quantile_cuts USING (variable)
    UNION ALL
    SELECT variable, modality, bp, 1 FROM @staged_levels WHERE eligible
),
scored AS (SELECT variable AS grp, x AS score, bp FROM series WHERE x IS NOT NULL)
SELECT variable, n_present, iv, abs(gini) AS gini, row_number() OVER (ORDER BY iv DESC, variable) AS iv_rank
FROM (SELECT variable, count(modality) AS n_present FROM outcomes GROUP BY variable)
LEFT JOIN (SELECT variable, sum(iv) AS iv FROM @marginal GROUP BY variable) USING (variable)
LEFT JOIN @auc ON grp = variable

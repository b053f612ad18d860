WITH numbers AS (SELECT *, 0 AS batch FROM @staged_numbers),
cleaned AS @cleaned,
cells AS (
    SELECT id AS stage_id, variable, CASE
        WHEN variable = 'nb_enf' THEN coalesce(x, 0)
        WHEN variable = 'mrev_cj' AND x > 100000 THEN (SELECT max(fill_value) FROM cleaned WHERE variable = 'mrev_tit')
        ELSE clean
    END AS final
    FROM cleaned
)
SELECT *
FROM cells
PIVOT (max(final) FOR variable IN (
    'dma', 'age_tit', 'zcom_sr_cl_mimpots', 'mrev_tit', 'mrev_cj', 'ancien_prof_tit', 'ancbanc_tit', 'ancien_banc_tit',
    'ratio_ress_rav', 'rav_rev', 'tx_edt', 'nb_enf'
))
JOIN (SELECT stage_id, ifnull(COLUMNS(['mclfchab1', 'mclfcsitfam', 'csp_tit']), 'Missing') FROM staged_features)
    USING (stage_id)

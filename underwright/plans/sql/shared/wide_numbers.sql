-- cells(stage_id, variable, final) with one column per numeric feature.
SELECT *
FROM cells
PIVOT (max(final) FOR variable IN (
    'age_tit', 'ressource', 'ancien_banc_tit', 'mrev_tit', 'ancien_prof_tit', 'zcom_sr_cl_mimpots', 'charge',
    'ratio_ress_rav'
))

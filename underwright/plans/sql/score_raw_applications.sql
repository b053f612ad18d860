WITH features AS @feature_table,
numbers AS (
    SELECT app_id AS id, 0 AS batch, variable, x
    FROM features UNPIVOT INCLUDE NULLS (x FOR variable IN (
        age_tit, ressource, ancien_banc_tit, mrev_tit, ancien_prof_tit, zcom_sr_cl_mimpots, charge, ratio_ress_rav
    ))
),
prepared AS (
    SELECT id, variable, clean FROM @cleaned
    UNION ALL BY NAME
    SELECT app_id AS id, variable, coalesce(raw, 'Missing') AS modality
    FROM features UNPIVOT INCLUDE NULLS (raw FOR variable IN (mclfchab1, mclfcsitfam, csp_tit))
)
SELECT app_id, score, prediction FROM @prepared_scores JOIN @derived ON id = app_id WHERE eligible

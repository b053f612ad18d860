-- Whether each criterion holds for each application at each horizon.
SELECT *, coalesce(first_event <= h, false) AS holds, coalesce(nb_obs, 0) >= h AS observed
FROM (
    SELECT
        app_id, gen_demande, gen_active, eligible, in_default, nb_obs,
        unnest(['R1', 'R2', 'R3', 'R4', 'R5', 'R6', 'CTX',
            'CTX_R1', 'CTX_R2', 'CTX_R3', 'CTX_R4', 'CTX_R5', 'CTX_R6']) AS criterion,
        unnest(arrears || [hmin_ctx_min] || [least(stage, hmin_ctx_min) FOR stage IN arrears]) AS first_event
    FROM (
        SELECT *, [hmin_r1_min, hmin_r2_min, hmin_r3_min, hmin_r4_min, hmin_r5_min, hmin_r6_min] AS arrears
        FROM @derived
    )
), range(1, 25) AS horizons(h)

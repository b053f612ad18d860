-- The applications with their derived variables.
SELECT
    *,
    CASE WHEN regexp_full_match(tdprdcreat::VARCHAR, '(19|20)\d\d(0[1-9]|1[0-2])\d\d')
        THEN try_strptime(left(tdprdcreat::VARCHAR, 6), '%Y%m')::DATE END AS gen_demande,
    CASE WHEN regexp_full_match(activite_date_min::VARCHAR, '(19|20)\d\d(0[1-9]|1[0-2])\d\d')
        THEN try_strptime(left(activite_date_min::VARCHAR, 6), '%Y%m')::DATE END AS gen_active,
    date_diff('month', gen_demande, gen_active)::INT AS horizon_activ,
    CASE WHEN zcom_se_nsoc IN (236, 240) THEN 'A' WHEN zcom_se_nsoc IN (133, 134, 237, 238, 239) THEN 'B' END AS entite,
    CASE
        WHEN tdprcposa IN ('SAN', 'ENC', 'FIN', 'RET', 'SOL', 'INS') THEN 'ACP'
        WHEN tdprcposa IN ('ANN', 'SS', 'PRA') THEN 'SS'
        WHEN tdprcposa IN ('REF', 'RAG') THEN 'REF'
    END AS decision,
    coalesce(decision = 'ACP', false) AS financed,
    coalesce(mouch_atena_fraudcode IN ('CG1', 'CG2'), false) AS fraud,
    coalesce(activite_date_min <> 99999999, true) AS active,
    financed AND NOT fraud AND coalesce(horizon_activ <= 4, false) AS eligible,
    if((hmin_r3_min > 0 AND hmin_r3_min < 13) OR (hmin_ctx_min > 0 AND hmin_ctx_min < 13), 0, 1) AS bp,
    coalesce(hmin_r3_min <= 12 OR hmin_ctx_min <= 12, false) AS in_default,
    if(mcliccsp__1 IN (0, 89, 92, 94, 95, 98), 0, if(isnan(mclimress__1), NULL, mclimress__1)) AS mrev_tit,
    if(mcliccsp__2 IN (0, 89, 92, 94, 95, 98), 0, if(isnan(mclimress__2), NULL, mclimress__2)) AS mrev_cj,
    list_sum([x FOR x IN [mrev_tit, mrev_cj, mclfmallocfam, mclfmalloclog, 0] IF NOT isnan(x)]) AS ressource,
    list_sum([x FOR x IN [mclfmfraisgard, mcpfmmensres1, mcpfmmensres2, 0] IF NOT isnan(x)]) AS charge
FROM applications
LEFT JOIN @occupations AS holder(csp_tit, mcliccsp__1) USING (mcliccsp__1)

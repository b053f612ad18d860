-- The feature table of the raw applications.
SELECT
    app_id, gen_demande, gen_active, horizon_activ,
    year(gen_demande) - TRY_CAST(regexp_extract(mclidnais__1[7:], '^(19|20)[0-9]{2}$') AS DOUBLE) AS age_tit,
    if(isnan(mbqrbouvcpte__1), NULL, mbqrbouvcpte__1) + if(mbqrbouvcpte__1 > 23, 1900, 2000) AS ancbanc_tit,
    year(gen_demande) - ancbanc_tit AS ancien_banc_tit,
    year(gen_demande) - job_year - if(job_year > 23, 1900, 2000) AS ancien_prof_tit,
    mrev_tit, ressource, charge,
    nullif(if(ressource = charge, ressource * 'inf'::DOUBLE, ressource / (ressource - charge)), 'nan')
        AS ratio_ress_rav,
    if(isnan(zcom_sr_cl_mimpots), NULL, zcom_sr_cl_mimpots) AS zcom_sr_cl_mimpots,
    financed::INT AS flag_finance, fraud::INT AS fraudeur, active::INT AS flag_actif,
    bp, csp_tit, mclfchab1, mclfcsitfam
FROM (SELECT *, TRY_CAST(regexp_extract(mclicancprof__1, '^[0-9]{1,2}$') AS DOUBLE) AS job_year FROM @derived)

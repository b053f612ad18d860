SELECT
    app_id,
    if(mcliccsp__2 = 0, NULL, coalesce(label, 'Else')) AS csp_cj,
    mrev_cj,
    year(gen_demande) - TRY_CAST(regexp_extract(mclidnais__2[7:], '^(19|20)[0-9]{2}$') AS DOUBLE) AS age_cj,
    year(gen_demande) - job_year - if(job_year > 23, 1900, 2000) AS ancien_prof_cj,
    year(gen_demande) - if(isnan(mbqrbouvcpte__2), NULL, mbqrbouvcpte__2) - if(mbqrbouvcpte__2 > 23, 1900, 2000)
        AS ancien_banc_cj,
    year(gen_demande) - if(isnan(mclfcanchab1), NULL, mclfcanchab1) - if(mclfcanchab1 > 23, 1900, 2000) AS ancien_habit,
    TRY_CAST(regexp_extract(mclfbenf, '^[0-9]{1,2}$') AS INT) AS nb_enf,
    ressource - charge AS rav,
    nullif(if(ressource = 0, charge * 'inf'::DOUBLE, charge / ressource), 'nan') AS tx_edt,
    nullif(if(mrev_tit + mrev_cj = 0, rav * 'inf'::DOUBLE, rav / (mrev_tit + mrev_cj)), 'nan') AS rav_rev,
    mdcomdma / 100 AS dma,
    mdprmdeco / 100 AS mdecouvert
FROM (SELECT *, TRY_CAST(regexp_extract(mclicancprof__2, '^[0-9]{1,2}$') AS DOUBLE) AS job_year FROM @derived)
LEFT JOIN @occupations ON code = mcliccsp__2

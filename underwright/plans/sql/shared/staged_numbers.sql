-- One row per staged row and measure; x is null where the measure is missing.
SELECT stage_id AS id, gen_demande, window_name, eligible, bp, variable, if(isnan(raw), NULL, raw) AS x
FROM @staged
UNPIVOT INCLUDE NULLS (raw FOR variable IN (
    age_tit, mrev_tit, mrev_cj, ressource, charge, ancbanc_tit, ancien_banc_tit, ancien_prof_tit,
    ratio_ress_rav, rav_rev, tx_edt, zcom_sr_cl_mimpots, dma, nb_enf
))

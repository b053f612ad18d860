-- One row per staged row and category.
SELECT stage_id AS id, gen_demande, window_name, eligible, bp, weight, variable, modality
FROM @staged
UNPIVOT INCLUDE NULLS (modality FOR variable IN (mclfchab1, mclfcsitfam, csp_tit, mdprcprodcom))

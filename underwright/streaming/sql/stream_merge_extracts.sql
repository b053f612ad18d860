SELECT
    tdprnfoy, tdprncont, tdprncarte, tdprndt, count(*) OVER dossier AS n_lines,
    min(extracted_on) OVER dossier AS first_extracted_on, line_id, extracted_on, tdprcposa, hmin_r1_min, nb_obs
FROM @keyed_lines
WINDOW dossier AS (PARTITION BY tdprnfoy, tdprncont, tdprncarte, tdprndt)
QUALIFY row_number() OVER (dossier ORDER BY extracted_on DESC, line_id DESC) = 1

WITH candidates AS (
    SELECT * EXCLUDE (line_id), line_id AS source_id, true AS delivered FROM @keyed_lines
    UNION ALL BY NAME
    SELECT
        tdprnfoy, tdprncont, tdprncarte, tdprndt, tdprcposa, tdprdcreat,
        if(isnan(hmin_r1_min), NULL, hmin_r1_min) AS hmin_r1_min,
        nb_obs, app_id AS source_id, false AS delivered
    FROM applications
    WHERE list_count([tdprnfoy, tdprncont, tdprncarte, tdprndt]) = 4
)
SELECT
    tdprnfoy, tdprncont, tdprncarte, tdprndt,
    CASE WHEN NOT delivered THEN 'kept' WHEN bool_and(delivered) OVER dossier THEN 'inserted' ELSE 'updated' END
        AS outcome,
    source_id, tdprcposa, tdprdcreat, hmin_r1_min, nb_obs
FROM candidates
WINDOW dossier AS (PARTITION BY tdprnfoy, tdprncont, tdprncarte, tdprndt)
QUALIFY row_number() OVER (dossier ORDER BY delivered DESC, extracted_on DESC, source_id DESC) = 1

WITH decided AS (SELECT id AS row_id, score, (score >= 0.915)::INT AS pred FROM @reference_scores),
pinned AS (
    SELECT *, pred = 0 AND count(*) OVER (PARTITION BY pred) >= 2
        AND rank() OVER (PARTITION BY pred ORDER BY row_id) <= 2 AS first
    FROM decided
)
SELECT
    row_id, score, pred,
    row_number() OVER (ORDER BY first DESC, row_id) - 1 AS queue_index,
    queue_index + 1 < count(*) OVER () AS has_more,
    CASE 1 WHEN mclfchab1_l THEN 'Locataire' WHEN mclfchab1_p THEN 'Propriétaire'
        WHEN mclfchab1_f THEN 'Hébergé par famille' ELSE 'Autre' END AS housing,
    CASE 1 WHEN mclfcsitfam_k THEN 'Concubinage' WHEN mclfcsitfam_m THEN 'Mariage' ELSE 'Autre' END AS family,
    CASE 1 WHEN csp_tit_worker THEN 'Employé' WHEN csp_tit_managerial_position THEN 'Position managériale'
        WHEN csp_tit_retired THEN 'Retraité' ELSE 'Autre' END AS occupation
FROM pinned JOIN model_rows USING (row_id)

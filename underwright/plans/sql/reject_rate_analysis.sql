WITH outcomes AS (
    SELECT variable, modality, if(financed, bp, NULL) AS bp, 1 AS weight
    FROM @derived UNPIVOT (modality FOR variable IN (csp_tit, entite, mclfchab1))
)
SELECT
    variable, modality, nb_applicants::BIGINT AS nb_applicants, nb_good::BIGINT AS nb_good, nb_bad::BIGINT AS nb_bad,
    1 - (nb_good + nb_bad) / nb_applicants AS reject_rate, risk_rate, woe, iv
FROM @marginal

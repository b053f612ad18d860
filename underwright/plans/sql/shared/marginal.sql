-- The marginal table of outcomes(variable, modality, bp, weight).
SELECT
    variable, modality,
    sum(weight) AS nb_applicants,
    coalesce(sum(weight) FILTER (bp = 1), 0) AS nb_good,
    coalesce(sum(weight) FILTER (bp = 0), 0) AS nb_bad,
    nb_good / nullif(sum(nb_good) OVER own, 0) AS freq_good,
    nb_bad / nullif(sum(nb_bad) OVER own, 0) AS freq_bad,
    nb_applicants / sum(nb_applicants) OVER own AS freq_total,
    nb_bad / nullif(nb_good + nb_bad, 0) AS risk_rate,
    coalesce(nb_good / nullif(nb_bad, 0), 'inf') AS odds,
    ln((nb_good + 0.5) / (sum(nb_good) OVER own + 0.5) / ((nb_bad + 0.5) / (sum(nb_bad) OVER own + 0.5))) AS woe,
    (freq_good - freq_bad) * woe AS iv
FROM outcomes
WHERE modality IS NOT NULL
GROUP BY variable, modality
WINDOW own AS (PARTITION BY variable)

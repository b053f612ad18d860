-- The staged portfolio, with eligibility and time window.
SELECT
    *,
    coalesce(flag_finance = 1 AND fraudeur = 0 AND flag_actif = 1 AND horizon_activ <= 4, false) AS eligible,
    CASE
        WHEN gen_demande BETWEEN DATE '2014-05-01' AND DATE '2015-12-01' THEN 'model'
        WHEN gen_demande BETWEEN DATE '2016-01-01' AND DATE '2016-08-01' THEN 'monitoring'
    END AS window_name
FROM staged_features

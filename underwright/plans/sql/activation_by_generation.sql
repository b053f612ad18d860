SELECT
    segment, gen_demande, h, count(*) AS n_total, count(*) FILTER (horizon_activ <= h) AS n_activated,
    n_activated / n_total AS activation_rate
FROM @segmented, range(0, 19, 3) AS horizons(h)
WHERE gen_demande IS NOT NULL
GROUP BY segment, gen_demande, h
HAVING count(horizon_activ) > 0

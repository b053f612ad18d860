SELECT
    segment, grain, if(grain = 'Y', make_date(year(gen_demande), 1, 1), gen_demande) AS period_start, h,
    count(*) AS n_total, count(*) FILTER (horizon_activ <= h) AS n_activated, n_activated / n_total AS activation_rate
FROM @segmented, range(19) AS horizons(h), (VALUES ('Y'), ('M')) AS grains(grain)
WHERE gen_demande IS NOT NULL
GROUP BY segment, grain, period_start, h
HAVING min(horizon_activ) <= 19

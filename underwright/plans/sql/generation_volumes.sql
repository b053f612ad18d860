SELECT
    segment, gen_month,
    count(*) FILTER (event = 'gen_demande') AS n_requests, count(*) FILTER (event = 'gen_active') AS n_activations
FROM @segmented UNPIVOT (gen_month FOR event IN (gen_demande, gen_active))
GROUP BY ALL

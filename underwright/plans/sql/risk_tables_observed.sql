SELECT
    gen_demande, criterion, h, count(*) AS n_total, count(*) FILTER (observed) AS n_observed,
    count(*) FILTER (observed AND holds) AS n_bad, n_bad / n_total AS risk_rate,
    n_bad / nullif(n_observed, 0) AS observed_rate
FROM @defaults
WHERE eligible
GROUP BY gen_demande, criterion, h

SELECT gen_demande, criterion, h, count(*) AS n_total, count(*) FILTER (holds) AS n_bad, n_bad / n_total AS risk_rate
FROM @defaults
WHERE gen_demande IS NOT NULL
GROUP BY gen_demande, criterion, h

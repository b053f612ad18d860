SELECT
    population, gen_demande, count(*) AS n_total, count(*) FILTER (in_default) AS n_bad, n_bad / n_total AS risk_rate,
    sum(n_bad) OVER (PARTITION BY population) / sum(n_total) OVER (PARTITION BY population) AS average_rate
FROM @derived, (VALUES ('all'), ('eligible')) AS populations(population)
WHERE population = 'all' OR eligible
GROUP BY population, gen_demande
QUALIFY gen_demande IS NOT NULL

-- The stability index of each period in actual(period, variable, bin) against expected(variable, bin).
WITH shares AS (
    SELECT period, variable, bin, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY period, variable) AS a
    FROM actual GROUP BY period, variable, bin
    UNION ALL BY NAME
    SELECT period, variable, bin, count(*) / sum(count(*)) OVER (PARTITION BY period, variable) AS e
    FROM expected, (SELECT DISTINCT period FROM actual) GROUP BY period, variable, bin
),
bins AS (
    SELECT period, variable, bin, max(n) AS n, coalesce(max(e), 1e-6) AS e, coalesce(max(a), 1e-6) AS a
    FROM shares GROUP BY ALL
)
SELECT period, variable, sum(n)::BIGINT AS n_actual, sum(if(bin IS NULL, 0, (e - a) * ln(e / a))) AS psi
FROM bins GROUP BY ALL

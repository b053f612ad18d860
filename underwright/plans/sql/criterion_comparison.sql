WITH counts AS (
    SELECT
        'H' || h || '_' || criterion AS name, count(*) AS n, count(*) FILTER (in_default) AS n_base,
        count(*) FILTER (holds) AS n_var, count(*) FILTER (holds AND in_default) AS n_both
    FROM @defaults
    WHERE starts_with(criterion, 'CTX_') AND name <> 'H12_CTX_R3'
    GROUP BY name
),
tables AS (
    SELECT *, list_sum([pow(greatest(abs(cell[1] - cell[2] / n) - 0.5, 0), 2) / nullif(cell[2] / n, 0) FOR cell IN [
        [n_both, n_base * n_var],
        [n_base - n_both, n_base * (n - n_var)],
        [n_var - n_both, (n - n_base) * n_var],
        [n - n_base - n_var + n_both, (n - n_base) * (n - n_var)]
    ]]) AS chi2
    FROM counts
),
agreement AS (
    SELECT
        name AS criterion, n AS n_effective, n_base, n_var, n_both, n_base / n AS rate_base, n_var / n AS rate_var,
        n_both / nullif(n_base, 0) AS p_var_given_base, n_both / nullif(n_var, 0) AS p_base_given_var,
        n_both / nullif(n_base + n_var - n_both, 0) AS jaccard,
        CASE WHEN n >= 3 AND n_base NOT IN (0, n) AND n_var NOT IN (0, n)
            THEN sqrt(greatest(chi2 / n - 1 / (n - 1), 0) / (1 - 1 / (n - 1))) END AS cramers_v
    FROM tables
)
SELECT *, row_number() OVER (ORDER BY cramers_v DESC, jaccard DESC, p_base_given_var DESC, criterion) AS sort_rank
FROM agreement

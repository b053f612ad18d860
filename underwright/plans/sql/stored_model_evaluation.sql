WITH scored AS (
    SELECT model_version AS grp, id, bp, sum(@leaf_value) AS score, 1 / (1 + exp(-score)) AS p
    FROM @reference_vectors, @trees GROUP BY grp, id, bp
),
decisions AS (
    SELECT
        grp, coalesce(avg(bp) FILTER (p >= 0.5), 0) AS precision_good,
        coalesce(avg((p >= 0.5)::INT) FILTER (bp = 1), 0) AS recall_good,
        avg((p >= 0.915)::INT) AS accept_rate, min(p) AS min_score, max(p) AS max_score
    FROM scored GROUP BY grp
)
SELECT grp AS model_version, n_scored AS n_rows, auc, gini, decisions.* EXCLUDE (grp)
FROM @auc JOIN decisions USING (grp)

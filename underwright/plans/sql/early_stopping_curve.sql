WITH RECURSIVE scored AS (
    SELECT tree_no AS grp, bp, sum(@leaf_value) OVER (PARTITION BY id ORDER BY tree_no) AS score
    FROM @reference_vectors, @trees WHERE model_version = '1.0.0'
),
losses AS (SELECT grp, avg(-ln(abs(1 - bp - 1 / (1 + exp(-score))))) AS log_loss FROM scored GROUP BY grp),
walk AS (
    SELECT grp, log_loss AS best, 0 AS idle FROM losses WHERE grp = 1
    UNION ALL
    SELECT losses.grp, if(log_loss < best - 0.0001, log_loss, best), if(log_loss < best - 0.0001, 0, idle + 1)
    FROM walk JOIN losses ON losses.grp = walk.grp + 1 WHERE idle < 10
)
SELECT grp AS round_no, auc, log_loss, grp = (SELECT max(grp) FROM walk) AS stops_here FROM @auc JOIN losses USING (grp)

-- The AUC of each group in scored(grp, score, bp), from the mean ranks of its good rows.
SELECT
    grp, count(*) AS n_scored, count(*) FILTER (bp = 0) AS n_bad,
    (sum(place * bp) - sum(bp) * (sum(bp) + 1) / 2) / nullif(sum(bp) * n_bad, 0) AS auc,
    2 * auc - 1 AS gini
FROM (
    SELECT *, rank() OVER (PARTITION BY grp ORDER BY score) + (count(*) OVER (PARTITION BY grp, score) - 1) / 2 AS place
    FROM scored
)
GROUP BY grp

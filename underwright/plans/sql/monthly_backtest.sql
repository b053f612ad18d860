WITH scored AS (
    SELECT {'model_version': model_version, 'gen_demande': gen_demande} AS grp, score, bp
    FROM score_log JOIN @derived USING (app_id)
    WHERE eligible AND nb_obs >= 12 AND NOT isnan(score)
    QUALIFY row_number() OVER (PARTITION BY app_id, model_version ORDER BY scored_at, log_id) = 1
),
decisions AS (
    SELECT grp, avg((score >= 0.915)::INT) AS accept_rate, avg(1 - bp) FILTER (score >= 0.915) AS accepted_risk
    FROM scored GROUP BY grp
)
SELECT grp.model_version, grp.gen_demande, n_scored, n_bad, auc, accept_rate, accepted_risk
FROM (SELECT * FROM @auc JOIN decisions USING (grp))

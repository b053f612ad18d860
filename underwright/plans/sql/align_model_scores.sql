WITH latest AS (
    SELECT app_id, model_version, if(isnan(score), NULL, score) AS score
    FROM score_log
    WHERE app_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id, model_version ORDER BY scored_at DESC, log_id DESC) = 1
)
SELECT
    app_id, older.score AS score_old, newer.score AS score_new,
    CASE WHEN newer.app_id IS NULL THEN 'old_only' WHEN older.app_id IS NULL THEN 'new_only' ELSE 'both' END
        AS presence,
    app_id IN (SELECT app_id FROM applications) AS in_applications
FROM (SELECT * FROM latest WHERE model_version = '0.8.0') AS older
FULL JOIN (SELECT * FROM latest WHERE model_version = '0.9.0') AS newer USING (app_id)

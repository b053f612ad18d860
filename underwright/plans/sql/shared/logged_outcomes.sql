-- The scored log entries, copies once, of financed applications.
SELECT model_version, scored_at, score, bp
FROM (SELECT DISTINCT * FROM score_log) JOIN @derived USING (app_id)
WHERE financed AND NOT isnan(score)

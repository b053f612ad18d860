WITH numbers AS (SELECT *, 0 AS batch FROM @staged_model_numbers),
cells AS (
    SELECT
        id AS stage_id, variable,
        if(isfinite(q[3] - q[1]) AND clean NOT BETWEEN q[1] - 2 * (q[3] - q[1]) AND q[3] + 2 * (q[3] - q[1]), q[2],
            clean) AS final
    FROM (SELECT *, quantile_cont(clean, [0.25, 0.5, 0.75]) OVER (PARTITION BY variable) AS q FROM @cleaned)
),
levels AS @staged_model_levels
SELECT * FROM @wide_numbers JOIN @staged_indicators USING (stage_id)

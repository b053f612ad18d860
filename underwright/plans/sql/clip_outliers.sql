WITH cells AS (
    SELECT
        app_id, variable, if(isnan(raw), NULL, raw) AS x,
        quantile_cont(x, [0.25, 0.75]) OVER (PARTITION BY variable) AS q,
        if(x IS NULL, NULL, least(greatest(x, q[1] - 2 * (q[2] - q[1])), q[2] + 2 * (q[2] - q[1]))) AS clipped
    FROM applications
    UNPIVOT INCLUDE NULLS (raw FOR variable
        IN (mclimress__1, mclimress__2, mclfmallocfam, mcpfmmensres1, zcom_sr_cl_mimpots))
)
SELECT *, n_clipped > 0 AS has_outlier
FROM (SELECT app_id, variable, clipped FROM cells)
PIVOT (max(clipped) FOR variable
    IN ('mclimress__1', 'mclimress__2', 'mclfmallocfam', 'mcpfmmensres1', 'zcom_sr_cl_mimpots'))
JOIN (SELECT app_id, count(*) FILTER (clipped <> x) AS n_clipped FROM cells GROUP BY app_id) USING (app_id)

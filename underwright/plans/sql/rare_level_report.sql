WITH levels AS (
    SELECT variable, level, count(level) AS n,
        level IS NOT NULL AND 20 * n < sum(n) OVER (PARTITION BY variable) AS rare
    FROM applications
    UNPIVOT INCLUDE NULLS (level FOR variable IN (mclfchab1, mclfcsitfam, mdprcprodcom, mdprctypeprod, tdprcposa))
    GROUP BY variable, level
)
SELECT
    variable, count(level) AS levels_before, count(DISTINCT if(rare, 'others', level)) AS levels_after,
    sum(if(rare, n, 0))::BIGINT AS n_rows_grouped,
    coalesce(list(level ORDER BY level) FILTER (rare), []) AS grouped_levels
FROM levels
GROUP BY variable

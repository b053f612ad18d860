WITH series AS (
    SELECT variable, x, bp FROM @derived UNPIVOT (x FOR variable IN (mclimress__1, zcom_sr_cl_mimpots))
    WHERE eligible AND NOT isnan(x)
),
limits AS (
    SELECT variable, list_sort(list_distinct(
        [min(x), max(x)] || if(variable = 'mclimress__1', [1000, 1700, 2500, 4000, 100000], [0, 500, 2000, 10000])
    )) AS edges
    FROM series GROUP BY variable
)
SELECT * FROM @band_risk

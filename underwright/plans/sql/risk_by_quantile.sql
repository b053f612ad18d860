WITH series AS (
    SELECT *, if(variable = 'ressource', 5, 7) AS q FROM @staged_numbers WHERE variable IN ('ressource', 'age_tit')
),
limits AS @quantile_edges
SELECT * FROM @band_risk

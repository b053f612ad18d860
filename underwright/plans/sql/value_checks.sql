WITH cells AS (
    SELECT column_name, if(isnan(raw), NULL, raw) AS x
    FROM (SELECT bp::DOUBLE AS bp, fraudeur::DOUBLE AS fraudeur, weight, ressource, tx_edt, nb_enf FROM staged_features)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (bp, fraudeur, weight, ressource, tx_edt, nb_enf))
)
SELECT column_name, 'not_null' AS check_name, count(*) - count(x) AS n_flagged, n_flagged = 0 AS passed
FROM cells GROUP BY 1
UNION ALL
SELECT column_name, 'weight', count(*) FILTER (x IS NULL OR x <= 0) AS n, n = 0 FROM cells GROUP BY 1
UNION ALL
SELECT column_name, 'target', count(*) FILTER (x <> 0 AND x <> 1) AS n, n = 0 OR bool_and((x BETWEEN 0 AND 1) IS TRUE)
FROM cells GROUP BY 1
UNION ALL
SELECT column_name, 'two_classes', 0, count(DISTINCT x) >= 2 FROM cells GROUP BY 1

WITH pairs AS (SELECT coalesce(csp_tit, 'nan') AS occupation, coalesce(mclfchab1, 'nan') AS housing FROM @derived)
SELECT occupation, housing, coalesce(n, 0) AS n_rows, across * down / (SELECT count(*) FROM pairs) AS n_expected
FROM (SELECT occupation, count(*) AS across FROM pairs GROUP BY ALL)
JOIN (SELECT housing, count(*) AS down FROM pairs GROUP BY ALL) ON true
LEFT JOIN (SELECT occupation, housing, count(*) AS n FROM pairs GROUP BY ALL) USING (occupation, housing)

-- Volume and risk of series(variable, x, bp) in those bands.
SELECT
    b.variable, band_no, lower_edge, upper_edge,
    count(x) AS nb_applicants,
    count(x) FILTER (bp = 0) AS nb_bad,
    nb_applicants / sum(nb_applicants) OVER (PARTITION BY b.variable) AS volume_share,
    nb_bad / nullif(nb_applicants, 0) AS risk_rate,
    sum(nb_bad) OVER (PARTITION BY b.variable) / sum(nb_applicants) OVER (PARTITION BY b.variable) AS average_risk
FROM @bands AS b
LEFT JOIN series AS s ON s.variable = b.variable AND x <= upper_edge AND (x > lower_edge OR band_no = 1)
GROUP BY b.variable, band_no, lower_edge, upper_edge

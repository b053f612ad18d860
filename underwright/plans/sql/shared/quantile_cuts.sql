-- Those quantiles that are finite and strictly between the variable's extremes.
SELECT variable, [edge FOR edge IN edges IF isfinite(edge) AND edge > low AND edge < high] AS cuts
FROM @quantile_edges
JOIN (SELECT variable, min(x) AS low, max(x) AS high FROM series GROUP BY variable) USING (variable)

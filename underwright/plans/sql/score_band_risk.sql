WITH series AS (SELECT model_version AS variable, least(greatest(score, 0), 1) AS x, bp, 10 AS q FROM @logged_outcomes),
banded AS (
    SELECT variable AS model_version, @bin + 1 AS band_no, x, bp FROM series JOIN @quantile_cuts USING (variable)
)
SELECT
    model_version, band_no, min(x) AS min_score, max(x) AS max_score, count(*) AS n_scored,
    count(*) FILTER (bp = 0) AS n_bad, n_bad / n_scored AS risk_rate, avg(1 - x) AS predicted_risk,
    sum(n_bad) OVER (own ORDER BY band_no) / nullif(sum(n_bad) OVER own, 0) AS cum_bad_share
FROM banded
GROUP BY model_version, band_no
WINDOW own AS (PARTITION BY model_version)

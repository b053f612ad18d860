WITH measures AS (
    SELECT COLUMNS('^(mclimress|mbqr|mclfcanc|mclfm|mcpfm|zcom_sr|mdcomdma|mdprmdeco|mdprbduree|hmin|nb_obs)')::DOUBLE
    FROM applications
),
cells AS (
    SELECT column_name, if(isnan(raw), NULL, raw) AS x
    FROM measures UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name, count(x) AS n_present, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, median(x) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM cells
GROUP BY column_name

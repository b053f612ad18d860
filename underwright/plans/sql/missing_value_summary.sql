SELECT
    column_name, count(*) FILTER (missing) AS nb_na, 100 * nb_na / count(*) AS pct_na,
    row_number() OVER (ORDER BY nb_na DESC, column_name) AS na_rank
FROM (
    SELECT COLUMNS(*) IS NULL OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan' AS "\0"
    FROM applications
)
UNPIVOT (missing FOR column_name IN (COLUMNS(*)))
GROUP BY column_name

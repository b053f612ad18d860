WITH texts AS (
    SELECT COLUMNS([
        'tdprcposa', 'mouch_atena_fraudcode', 'mclidnais__1', 'mclidnais__2', 'mclicancprof__1', 'mclicancprof__2',
        'mclfbenf', 'mclfchab1', 'mclfcsitfam', 'mdprcprodcom', 'mdprctypeprod',
        'tdprnfoy', 'zcom_se_nsoc', 'mcliccsp__1', 'mcliccsp__2'
    ])::VARCHAR
    FROM applications
)
SELECT
    column_name, row_number() OVER (own ORDER BY count(*) DESC, value_text) AS value_rank, value_text,
    count(*) AS n_rows, n_rows / sum(n_rows) OVER own AS share, count(*) OVER own AS n_distinct
FROM texts UNPIVOT (value_text FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, value_text
WINDOW own AS (PARTITION BY column_name)
QUALIFY value_rank <= 5

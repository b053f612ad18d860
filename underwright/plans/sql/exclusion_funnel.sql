WITH exits AS (
    SELECT CASE WHEN NOT financed THEN 1 WHEN fraud THEN 2 WHEN NOT active THEN 3 WHEN NOT eligible THEN 4 ELSE 5 END
        AS exit_step
    FROM @derived
)
SELECT
    step_no, step_name, count(*) FILTER (exit_step >= step_no) AS rows_before,
    count(*) FILTER (exit_step = step_no) AS rows_removed, count(*) FILTER (exit_step > step_no) AS rows_after
FROM (VALUES (1, 'not_financed'), (2, 'fraud'), (3, 'inactive'), (4, 'late_activation')) AS steps(step_no, step_name)
LEFT JOIN exits ON true
GROUP BY ALL

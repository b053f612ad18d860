SELECT
    array_to_string([coalesce(part::VARCHAR, 'nan') FOR part IN [tdprnfoy, tdprncont, tdprncarte, tdprndt]], ' ')
        AS nodos,
    count(*) AS n_rows, min(app_id) AS first_app_id, max(app_id) AS last_app_id,
    count(DISTINCT [tdprcposa]) AS n_statuses
FROM applications
GROUP BY 1
HAVING count(*) > 1
